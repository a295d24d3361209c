"""Structured Streaming jobs over arriving filing deliveries.

A delivery lands as a folder of any number of Parquet files and is then
announced by one small marker file that names the folder. `delivery_stream`
reads the markers, one per micro-batch and oldest first, and the whole
folder is handed to the job, so a delivery is never split. Each job is a
handler that keeps its state in a `Warehouse`: a micro-batch's outputs are
written to new folders and committed under the batch id, so a batch that
Spark runs again after a restart (same id, same rows) finds its commit and
changes nothing, while the stream checkpoint makes a restart resume after
the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from permitflow.functions.audit import mark_literal
from permitflow.functions.keys import content_digest
from permitflow.functions.parsing import parse_us_date
from permitflow.operators.enrich import enrich_filings
from permitflow.operators.staging import stage_filings
from permitflow.plans.build import FACT_TABLES, BuildState, full_build, incremental_run
from permitflow.operators.build_sql import date_sql, enriched_select, over_full_build, over_replay
from permitflow.plans.warehouse import Warehouse, later
from permitflow.session import RunSettings
from permitflow.sources.schemas import RAW_FILINGS_SCHEMA

ARRIVALS = "arrivals"  # folder of the markers


def announce(spark: SparkSession, landing: str, delivery: str) -> None:
    """Tell the streams over `landing` that all files of the folder `delivery` are there."""
    marker = spark.createDataFrame([(delivery,)], "delivery string").coalesce(1)
    marker.write.mode("append").text(os.path.join(landing, ARRIVALS))


def delivery_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The folders of the deliveries announced under `landing`, one per micro-batch, oldest first."""
    return (
        spark.readStream.schema("delivery string")
        .option("maxFilesPerTrigger", 1)
        .text(os.path.join(landing, ARRIVALS))
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Give `handler` the raw rows of every announced delivery, then stop."""
    spark = stream.sparkSession

    def arrived(markers: DataFrame, batch_id: int) -> None:
        folders = [r["delivery"] for r in markers.collect()]
        handler(spark.read.schema(RAW_FILINGS_SCHEMA).parquet(*folders), batch_id)

    q = (
        stream.writeStream.foreachBatch(arrived)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


class _Handler:
    """Shared commit bookkeeping: the last committed state, read once per handler."""

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.spark = spark
        self.wh = wh
        self._runs: list[dict] | None = None

    def committed(self) -> list[dict]:
        if self._runs is None:
            self._runs = self.wh.runs()
        return self._runs

    def last_state(self) -> dict | None:
        runs = self.committed()
        return runs[-1]["state"] if runs else None

    def done(self, batch_id: int) -> bool:
        return any(r["seq"] == batch_id for r in self.committed())

    def record(self, batch_id: int, state: dict) -> None:
        self.wh.commit(batch_id, f"batch{batch_id:06d}", state)
        self.committed().append({"seq": batch_id, "run_key": f"batch{batch_id:06d}", "state": state})


class StagingLoader(_Handler):
    """Stage each delivery: the first whole, later ones above the staging mark with an id."""

    def __init__(self, spark, wh, lookup: DataFrame, settings: RunSettings, tables=("staging",)):
        super().__init__(spark, wh)
        self.lookup = lookup
        self.settings = settings
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        prior = self.last_state()
        key = f"batch{batch_id:06d}"
        if prior is None:
            st = full_build(self.spark, batch, self.lookup, self.wh, self.settings, batch_id, key, self.tables, runs_follow=True)
        else:
            st = incremental_run(
                self.spark, BuildState(self.wh, prior), batch, self.lookup, self.settings, batch_id, key, self.tables
            )
        self.committed().append({"seq": batch_id, "run_key": key, "state": st.state})

    def table(self, name: str) -> DataFrame:
        return BuildState(self.wh, self.last_state()).table(name)


def fact_upserter(spark, wh, lookup, settings) -> StagingLoader:
    """Keep staging, enriched history and the fact current, delivery by delivery."""
    return StagingLoader(spark, wh, lookup, settings, tables=FACT_TABLES)


class DeliveryMonitor(_Handler):
    """One row per delivery: rows, missing ids, late rows, resent copies, bad filing dates.

    Resent copies are found with a table of content digests seen so far. Load time
    is part of the content, so only a late row can repeat an earlier delivery: just
    the late contents are looked up, and the table is not shuffled for them.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        prior = self.last_state() or {"seen": [], "monitor": [], "max_ts": None}
        mark = prior["max_ts"]
        late = F.col("load_timestamp").isNull()
        if mark is not None:
            late = late | (F.col("load_timestamp") <= mark_literal(mark))
        stats = batch.agg(
            F.min(parse_us_date("dobrundate")).alias("run_date"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("job_s1_no").isNull()).alias("null_ids"),
            F.count_if(late).alias("late_rows"),
            F.count_if(F.col("pre_filing_date").isNotNull() & parse_us_date("pre_filing_date").isNull()).alias(
                "bad_filing_dates"
            ),
            F.date_format(F.max("load_timestamp"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("_max_ts"),
        )
        got = stats.collect()[0]
        contents = batch.select(content_digest().alias("_content"), "load_timestamp").distinct()
        seen_path = self.wh.write(contents, "seen_contents")
        n_new = self.wh.read(seen_path).count()
        if prior["seen"]:
            looked_up = self.wh.read(self.wh.write(self.wh.read(seen_path).filter(late).select("_content"), "late_contents"))
            n_new -= self.wh.read(prior["seen"]).select("_content").join(looked_up, "_content", "left_semi").distinct().count()
        out = self.spark.createDataFrame(
            [(got["run_date"], got["rows"], got["null_ids"], got["late_rows"], got["rows"] - n_new, got["bad_filing_dates"])],
            "run_date date, rows bigint, null_ids bigint, late_rows bigint, resent_rows bigint, bad_filing_dates bigint",
        )
        mon_path = self.wh.write(out.coalesce(1), "delivery_monitor")
        self.record(
            batch_id,
            {
                "seen": prior["seen"] + [seen_path],
                "monitor": prior["monitor"] + [mon_path],
                "max_ts": later(mark, got["_max_ts"]),
            },
        )

    def table(self) -> DataFrame:
        return self.wh.read(self.last_state()["monitor"])


class AtRiskAlerts(_Handler):
    """Alert once per filing, at the first delivery in which it is at risk."""

    def __init__(self, spark, wh, lookup: DataFrame, settings: RunSettings):
        super().__init__(spark, wh)
        self.lookup = lookup
        self.settings = settings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        prior = self.last_state() or {"alerts": []}
        run_day = batch.agg(F.min(parse_us_date("dobrundate")).alias("d")).collect()[0]["d"]
        enriched = enrich_filings(stage_filings(batch, self.settings.run_ts), self.lookup, self.settings.run_ts)
        cand = (
            enriched.filter(F.col("job_id").isNotNull() & F.col("is_at_risk"))
            .groupBy("job_id")
            .agg(F.max("days_in_review").alias("days_in_review"))
            .select("job_id", F.lit(run_day).cast("date").alias("first_run"), "days_in_review")
        )
        if prior["alerts"]:
            cand = cand.join(self.wh.read(prior["alerts"]).select("job_id"), "job_id", "left_anti")
        path = self.wh.write(cand, "at_risk_alerts")
        self.record(batch_id, {"alerts": prior["alerts"] + [path]})

    def table(self) -> DataFrame:
        return self.wh.read(self.last_state()["alerts"])


class StageCounts(_Handler):
    """Running filings per stage over the current version of each filing.

    The current version of each id is kept as a table, dealt into buckets by id, so
    only a delivery's own rows are shuffled to be merged into it. It holds what ranks
    a version and tells its stage: columns after the status can't change the stage.
    A late copy with an older load time never displaces a newer version. NULL-id
    rows each count once.
    """

    BUCKETS = 64
    VERSION = ("load_timestamp", "latest_action_date", "job_type_code", "job_status_code", "status_description", "stage_group")

    def __init__(self, spark, wh, lookup: DataFrame, settings: RunSettings):
        super().__init__(spark, wh)
        self.lookup = lookup
        self.settings = settings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        prior = self.last_state() or {"current": None, "null_counts": [], "counts": None}
        enriched = enrich_filings(stage_filings(batch, self.settings.run_ts), self.lookup, self.settings.run_ts)
        versions = enriched.filter(F.col("job_id").isNotNull()).select("job_id", F.struct(*self.VERSION).alias("version"))
        current = versions.repartition(self.BUCKETS, "job_id").groupBy("job_id").agg(F.max("version").alias("version"))
        if prior["current"] is not None:
            before = self.wh.read(prior["current"]).withColumnRenamed("version", "before")
            current = before.join(current, "job_id", "full_outer").select("job_id", F.greatest("before", "version").alias("version"))
        cur_path = self.wh.write_buckets(current, "current_versions", "job_id", self.BUCKETS)
        nulls = enriched.filter(F.col("job_id").isNull()).groupBy("stage_group").agg(F.count(F.lit(1)).alias("n"))
        null_path = self.wh.write(nulls, "null_id_stage_counts")
        null_paths = prior["null_counts"] + [null_path]
        counts = (
            self.wh.read(cur_path)
            .groupBy(F.col("version.stage_group").alias("stage_group"))
            .agg(F.count(F.lit(1)).alias("n"))
            .unionByName(self.wh.read(null_paths))
            .groupBy("stage_group")
            .agg(F.sum("n").cast("bigint").alias("job_count"))
        )
        counts_path = self.wh.write(counts, "stage_counts")
        self.record(batch_id, {"current": cur_path, "null_counts": null_paths, "counts": counts_path})
        if prior["current"] is not None:
            self.wh.drop(prior["current"])

    def table(self) -> DataFrame:
        return self.wh.read(self.last_state()["counts"])


# Reference SQL (DuckDB, over job_filings and job_status_codes). Streamed
# deliveries end in the same tables as the replayed loads.
STREAM_STAGE_FILINGS_SQL = over_replay(
    "SELECT job_id, job_number, job_type_code, job_status_code, job_status, borough, house_number, street_name, "
    "block, lot, latitude, longitude, filing_date, latest_action_date, approval_date, initial_cost, building_type, "
    "existing_occupancy, proposed_occupancy, dob_run_date, load_timestamp, update_timestamp FROM r_staged"
)
STREAM_FACT_UPSERT_SQL = over_replay("SELECT * FROM r_fact")
STREAM_STAGE_COUNTS_SQL = over_full_build("SELECT stage_group, count(*) AS job_count FROM reporting GROUP BY stage_group")
STREAM_AT_RISK_FIRST_SEEN_SQL = over_full_build(
    """, risky AS (
    SELECT job_id, CAST(strptime(dob_run_date, '%m/%d/%Y') AS DATE) AS run_date, days_in_review
    FROM ("""
    + enriched_select("staged", ", s.dob_run_date")
    + """) e WHERE job_id IS NOT NULL AND is_at_risk),
firsts AS (SELECT job_id, min(run_date) AS first_run FROM risky GROUP BY job_id)
SELECT f.job_id, f.first_run, max(r.days_in_review) AS days_in_review
FROM firsts f JOIN risky r ON r.job_id = f.job_id AND r.run_date = f.first_run
GROUP BY f.job_id, f.first_run"""
)
STREAM_DELIVERY_MONITOR_SQL = ("""WITH runs AS (
    SELECT dobrundate, row_number() OVER (ORDER BY CAST(strptime(dobrundate, '%m/%d/%Y') AS DATE)) AS run_no
    FROM (SELECT DISTINCT dobrundate FROM job_filings)),
rows_ AS (SELECT j.*, r.run_no FROM job_filings j JOIN runs r USING (dobrundate)),
run_max AS (SELECT run_no, max(load_timestamp) AS m FROM rows_ GROUP BY run_no),
marks AS (SELECT run_no, max(m) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM run_max),
contents AS (
    SELECT min(run_no) AS first_run_no FROM rows_
    GROUP BY job_s1_no, job_no, job_type, job_status, job_status_descrp, borough, house_no, street_name, block, lot,
        latitude, longitude, pre_filing_date, latest_action_date, approved, initial_cost, building_type,
        existing_occupancy, proposed_occupancy, load_timestamp),
fresh AS (SELECT first_run_no AS run_no, count(*) AS n FROM contents GROUP BY first_run_no)
SELECT CAST(strptime(min(x.dobrundate), '%m/%d/%Y') AS DATE) AS run_date, count(*) AS rows,
    count(*) FILTER (WHERE x.job_s1_no IS NULL) AS null_ids,
    count(*) FILTER (WHERE x.load_timestamp IS NULL OR (m.prev IS NOT NULL AND x.load_timestamp <= m.prev)) AS late_rows,
    count(*) - coalesce(max(f.n), 0) AS resent_rows,
    count(*) FILTER (WHERE x.pre_filing_date IS NOT NULL AND (""" + "{date_expr}" + """) IS NULL) AS bad_filing_dates
FROM rows_ x JOIN marks m USING (run_no) LEFT JOIN fresh f USING (run_no)
GROUP BY x.run_no""").replace("{date_expr}", date_sql("x.pre_filing_date"))
