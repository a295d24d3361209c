"""Delivery history of filings: versions, stage moves, status periods, repeats.

Per-filing work first collapses rows to one per (filing, load time), so a
window over a filing sees at most one row per delivery time however many
copies were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.functions.keys import content_digest
from permitflow.functions.parsing import is_decimal_text, parse_cost, parse_us_date
from permitflow.operators.build_sql import STAGED_ORDER, cost_sql, date_sql, over_full_build
from permitflow.operators.merge import version_order
from permitflow.sources.schemas import STAGED_COLUMNS

TOP_LOTS = 20
TAX_LOT = ("borough", "block", "lot")
APPROVED_STAGES = ("APPROVED", "PERMIT_ISSUED", "COMPLETED")
# Columns whose changes are logged: all that describe the filing, not its delivery.
COMPARED = tuple(c for c in STAGED_COLUMNS if c not in ("job_id", "dob_run_date", "load_timestamp", "update_timestamp"))


def job_version_history(staged: DataFrame) -> DataFrame:
    """Per non-NULL job id: versions, runs, first and last load and status.

    Rows sharing a load time of one job are copies; if their codes differ
    the greatest code (NULL lowest) stands for that time.
    """
    per_time = (
        staged.filter(F.col("job_id").isNotNull())
        .groupBy("job_id", "load_timestamp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("job_status_code").alias("code"),
            F.collect_set("dob_run_date").alias("run_set"),
        )
    )
    return per_time.groupBy("job_id").agg(
        F.sum("n").cast("bigint").alias("versions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("run_set")))).cast("bigint").alias("runs"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.min_by("code", "load_timestamp").alias("first_status"),
        F.max_by("code", "load_timestamp").alias("last_status"),
    )


def _versions(enriched: DataFrame) -> DataFrame:
    """One row per (non-NULL job id, non-NULL load time): the version.

    Copies at one load time stand for one version; if they differ, the
    version's code and stage are each the greatest text (NULL lowest).
    """
    return (
        enriched.filter(F.col("job_id").isNotNull() & F.col("load_timestamp").isNotNull())
        .groupBy("job_id", "load_timestamp")
        .agg(
            F.max("stage_group").alias("stage_group"),
            F.max("job_status_code").alias("job_status_code"),
        )
    )


def stage_transition_counts(enriched: DataFrame) -> DataFrame:
    """Moves between stages from one delivered version of a filing to the next."""
    v = _versions(enriched)
    w = Window.partitionBy("job_id").orderBy("load_timestamp")
    pairs = v.select(
        "job_id",
        F.lag("stage_group").over(w).alias("from_stage"),
        F.col("stage_group").alias("to_stage"),
        F.row_number().over(w).alias("_pos"),
    ).filter(F.col("_pos") > 1)
    return (
        pairs.groupBy("from_stage", "to_stage")
        .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("job_id").alias("jobs"))
        .orderBy(F.col("transitions").desc(), F.col("from_stage").asc_nulls_last(), F.col("to_stage").asc_nulls_last())
    )


def status_history_scd2(enriched: DataFrame) -> DataFrame:
    """Type-2 history of each filing's status code with validity bounds.

    A period starts at the first version and at every version whose code
    differs from the one before (NULL equal to NULL); it lasts until the
    next period starts, and the open period is the current one.
    """
    v = _versions(enriched)
    w = Window.partitionBy("job_id").orderBy("load_timestamp")
    starts = v.withColumn("_prev", F.lag("job_status_code").over(w)).withColumn(
        "_pos", F.row_number().over(w)
    ).filter((F.col("_pos") == 1) | ~F.col("job_status_code").eqNullSafe(F.col("_prev")))
    wp = Window.partitionBy("job_id").orderBy("load_timestamp")
    return starts.select(
        "job_id",
        F.col("load_timestamp").alias("valid_from"),
        "job_status_code",
        "stage_group",
        F.lead("load_timestamp").over(wp).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def stage_duration_trend(enriched: DataFrame) -> DataFrame:
    """Per stage and month of entry: stays, those still open, those followed by approval, and their length.

    A stay lasts from the version that enters a stage to the next one in another
    stage. Lengths are calendar days of ended stays; the median is exact.
    """
    in_time = Window.partitionBy("job_id").orderBy("load_timestamp")
    versions = _versions(enriched).select(
        "job_id", "load_timestamp", "stage_group", F.lag("stage_group").over(in_time).alias("before"), F.row_number().over(in_time).alias("nth")
    )
    entered = versions.filter((F.col("nth") == 1) | ~F.col("stage_group").eqNullSafe(F.col("before")))
    stays = entered.select(
        "stage_group",
        F.to_date("load_timestamp").alias("since"),
        F.to_date(F.lead("load_timestamp").over(in_time)).alias("until"),
        F.lead("stage_group").over(in_time).alias("next_stage"),
    )
    days = F.datediff("until", "since")
    return stays.groupBy("stage_group", F.trunc("since", "month").alias("entered_month")).agg(
        F.count("*").alias("stays"),
        F.count_if(F.col("until").isNull()).alias("open_stays"),
        F.count_if(F.col("next_stage").isin(*APPROVED_STAGES)).alias("approved_next"),
        F.avg(days).alias("avg_days"),
        F.median(days).alias("median_days"),
    )


def _value_text(column: str):
    """A staged value as text: coordinates with six decimals, all else as Spark writes it."""
    value = F.col(column)
    return (value.cast("decimal(12,6)") if column in ("latitude", "longitude") else value).cast("string")


def filing_change_log(staged: DataFrame) -> DataFrame:
    """One row per value that differs between a filing's version and the one before.

    A filing's rows with one load time are copies; if they differ, the one that counts
    as the latest elsewhere stands for the version, which is the greatest by the same column order.
    """
    order = version_order(STAGED_COLUMNS, "job_id")
    dated = staged.filter("job_id is not null and load_timestamp is not null")
    versions = dated.groupBy("job_id", "load_timestamp").agg(F.max(F.struct(*[c for c in order if c != "load_timestamp"])).alias("v"))
    versions = versions.select("job_id", "load_timestamp", "v.*").select("job_id", "load_timestamp", F.struct(*[_value_text(c).alias(c) for c in COMPARED]).alias("now"))
    in_time = Window.partitionBy("job_id").orderBy("load_timestamp")
    pairs = versions.withColumn("was", F.lag("now").over(in_time)).filter("was is not null")
    values = [F.struct(F.lit(c).alias("column_name"), F.col("was")[c].alias("old_value"), F.col("now")[c].alias("new_value")) for c in COMPARED]
    changed = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select("job_id", F.col("load_timestamp").alias("changed_at"), F.inline(changed))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Contents delivered more than once, equal in all columns but the run date.

    Rows are dealt once, by a digest of their content, and then counted per run
    date and over all of them.
    """
    content = ["_content", "job_s1_no", "load_timestamp"]
    rows = raw.select(content_digest().alias("_content"), "job_s1_no", "load_timestamp", "dobrundate").repartition("_content")
    per_run = rows.groupBy(*content, "dobrundate").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_run.groupBy(*content)
        .agg(
            F.sum("n").alias("copies"),
            F.count("dobrundate").alias("runs"),
            F.min(parse_us_date("dobrundate")).alias("first_run"),
        )
        .filter(F.col("copies") > 1)
        .select("job_s1_no", "load_timestamp", "copies", "runs", "first_run")
    )


def unknown_status_codes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw status codes the lookup does not know exactly, NULL included."""
    known = lookup.select(F.col("status_code").alias("job_status"))
    return (
        raw.select("job_status", "job_s1_no")
        .join(known, "job_status", "left_anti")
        .groupBy("job_status")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("job_s1_no").alias("jobs"))
        .orderBy(F.col("rows").desc(), F.col("job_status").asc_nulls_last())
    )


def raw_parse_failures(raw: DataFrame) -> DataFrame:
    """Per parsed column: values delivered, values that do not parse, a sample.

    One pass over the raw table computes all eighteen counts and samples.
    """
    checks = {
        "pre_filing_date": parse_us_date("pre_filing_date").isNull(),
        "latest_action_date": parse_us_date("latest_action_date").isNull(),
        "approved": parse_us_date("approved").isNull(),
        "initial_cost": parse_cost("initial_cost").isNull(),
        "latitude": ~is_decimal_text("latitude"),
        "longitude": ~is_decimal_text("longitude"),
    }
    aggs = []
    for c, fails in checks.items():
        bad = F.col(c).isNotNull() & fails
        aggs += [
            F.count(c).alias(f"{c}__with"),
            F.count_if(bad).alias(f"{c}__bad"),
            F.min(F.when(bad, F.col(c))).alias(f"{c}__sample"),
        ]
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__with").alias("with_text"),
            F.col(f"{c}__bad").alias("unparsable"),
            F.col(f"{c}__sample").alias("sample_value"),
        )
        for c in checks
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def tax_lot_counts(staged: DataFrame) -> DataFrame:
    """Per tax lot (exact text, NULL equal to NULL): distinct filings and rows."""
    return staged.groupBy(*TAX_LOT).agg(
        F.countDistinct("job_id").alias("jobs"), F.count(F.lit(1)).alias("filings")
    )


def top_tax_lots(staged: DataFrame, n: int = TOP_LOTS) -> DataFrame:
    """Lots whose distinct filings reach the n-th largest value, ties at the cut kept.

    The cut is found with a distributed top-n, one scalar reaches Spark's driver,
    and ranks come from the histogram of the kept values, which has at most
    n rows; no step sorts all lots in one task.
    """
    lots = tax_lot_counts(staged)
    top = lots.select("jobs").orderBy(F.col("jobs").desc()).limit(n).collect()
    if not top:
        return lots.select(*TAX_LOT, "jobs", "filings", F.lit(None).cast("int").alias("rank")).limit(0)
    cut = top[-1]["jobs"]
    kept = lots.filter(F.col("jobs") >= F.lit(cut))
    hist = kept.groupBy("jobs").agg(F.count(F.lit(1)).alias("_lots"))
    wh = Window.orderBy(F.col("jobs").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "jobs", (F.lit(1) + F.coalesce(F.sum("_lots").over(wh), F.lit(0))).cast("int").alias("rank")
    )
    return (
        kept.join(F.broadcast(ranks), "jobs")
        .select(*TAX_LOT, "jobs", "filings", "rank")
        .orderBy("rank", *[F.col(c).asc_nulls_last() for c in TAX_LOT])
    )


def tax_lot_address_variants(staged: DataFrame) -> DataFrame:
    """Lots delivered under more than one address or coordinate spelling."""
    spelling = F.struct("house_number", "street_name", "latitude", "longitude")
    return (
        staged.filter(F.col("borough").isNotNull() & F.col("block").isNotNull() & F.col("lot").isNotNull())
        .groupBy(*TAX_LOT)
        .agg(F.countDistinct(spelling).alias("variants"), F.count(F.lit(1)).alias("filings"))
        .filter(F.col("variants") > 1)
        .orderBy(F.col("variants").desc(), *TAX_LOT)
    )


def job_number_rollup(latest_staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per job number: its filings' count, combined cost, first filing and last action.

    One job number covers one or two filings; each filing counts with its
    latest staged version. Approved and still-active filings are counted
    from the status lookup (an unknown code counts as neither).
    """
    flags = lookup.select(F.col("status_code").alias("_code"), "is_approved", "is_active")
    j = latest_staged.join(flags, latest_staged["job_status_code"] == flags["_code"], "left")
    return j.groupBy("job_number").agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("initial_cost").alias("total_cost"),
        F.min("filing_date").alias("first_filing_date"),
        F.max("latest_action_date").alias("last_action_date"),
        F.count_if(F.coalesce(F.col("is_approved"), F.lit(False))).alias("approved_filings"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_filings"),
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
_VERSIONS_SQL = """versions AS (
    SELECT job_id, load_timestamp, max(stage_group) AS stage_group, max(job_status_code) AS job_status_code
    FROM enriched WHERE job_id IS NOT NULL AND load_timestamp IS NOT NULL
    GROUP BY job_id, load_timestamp)"""

JOB_VERSION_HISTORY_SQL = over_full_build(""", per_time AS (
    SELECT job_id, load_timestamp, max(job_status_code) AS code FROM staged
    WHERE job_id IS NOT NULL GROUP BY job_id, load_timestamp)
SELECT s.job_id, s.versions, s.runs, s.first_load, s.last_load,
    (SELECT code FROM per_time p WHERE p.job_id = s.job_id AND p.load_timestamp = s.first_load) AS first_status,
    (SELECT code FROM per_time p WHERE p.job_id = s.job_id AND p.load_timestamp = s.last_load) AS last_status
FROM (SELECT job_id, count(*) AS versions, count(DISTINCT dob_run_date) AS runs,
        min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
      FROM staged WHERE job_id IS NOT NULL GROUP BY job_id) s""")
STAGE_TRANSITION_COUNTS_SQL = over_full_build(", " + _VERSIONS_SQL + """,
pairs AS (SELECT job_id, lag(stage_group) OVER w AS from_stage, stage_group AS to_stage, row_number() OVER w AS pos
    FROM versions WINDOW w AS (PARTITION BY job_id ORDER BY load_timestamp))
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT job_id) AS jobs
FROM pairs WHERE pos > 1 GROUP BY from_stage, to_stage""")
STATUS_HISTORY_SCD2_SQL = over_full_build(", " + _VERSIONS_SQL + """,
marked AS (SELECT job_id, load_timestamp, job_status_code, stage_group,
        lag(job_status_code) OVER w AS prev, row_number() OVER w AS pos
    FROM versions WINDOW w AS (PARTITION BY job_id ORDER BY load_timestamp)),
starts AS (SELECT * FROM marked WHERE pos = 1 OR prev IS DISTINCT FROM job_status_code)
SELECT job_id, load_timestamp AS valid_from, job_status_code, stage_group,
    lead(load_timestamp) OVER (PARTITION BY job_id ORDER BY load_timestamp) AS valid_to,
    lead(load_timestamp) OVER (PARTITION BY job_id ORDER BY load_timestamp) IS NULL AS is_current
FROM starts""")
STAGE_DURATION_TREND_SQL = over_full_build(", " + _VERSIONS_SQL + """,
marked AS (SELECT *, lag(stage_group) OVER w AS before, row_number() OVER w AS nth
    FROM versions WINDOW w AS (PARTITION BY job_id ORDER BY load_timestamp)),
stays AS (SELECT stage_group, load_timestamp::DATE AS since, lead(load_timestamp::DATE) OVER w AS until, lead(stage_group) OVER w AS next_stage
    FROM marked WHERE nth = 1 OR before IS DISTINCT FROM stage_group WINDOW w AS (PARTITION BY job_id ORDER BY load_timestamp))
SELECT stage_group, date_trunc('month', since)::DATE AS entered_month, count(*) AS stays, count(*) FILTER (WHERE until IS NULL) AS open_stays,
    count(*) FILTER (WHERE next_stage IN ('APPROVED', 'PERMIT_ISSUED', 'COMPLETED')) AS approved_next,
    avg(until - since) AS avg_days, median(until - since) AS median_days
FROM stays GROUP BY 1, 2""")


def _text_sql(c: str) -> str:
    return f"format('{{:.6f}}', {c})" if c.endswith("itude") else f"CAST({c} AS VARCHAR)"


FILING_CHANGE_LOG_SQL = over_full_build(f""", kept AS (
    SELECT * FROM staged WHERE job_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, load_timestamp ORDER BY {STAGED_ORDER}) = 1),
ordered AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp) AS nth FROM kept)
""" + " UNION ALL ".join(
    f"""SELECT job_id, b.load_timestamp AS changed_at, '{c}' AS column_name, {_text_sql('a.' + c)} AS old_value, {_text_sql('b.' + c)} AS new_value
    FROM ordered a JOIN ordered b USING (job_id) WHERE b.nth = a.nth + 1 AND {_text_sql('a.' + c)} IS DISTINCT FROM {_text_sql('b.' + c)}"""
    for c in COMPARED
))
DUPLICATE_DELIVERIES_SQL = """SELECT job_s1_no, load_timestamp, count(*) AS copies, count(DISTINCT dobrundate) AS runs,
    min(CAST(strptime(dobrundate, '%m/%d/%Y') AS DATE)) AS first_run
FROM job_filings
GROUP BY job_s1_no, job_no, job_type, job_status, job_status_descrp, borough, house_no, street_name, block, lot,
    latitude, longitude, pre_filing_date, latest_action_date, approved, initial_cost, building_type,
    existing_occupancy, proposed_occupancy, load_timestamp
HAVING count(*) > 1"""
UNKNOWN_STATUS_CODES_SQL = """SELECT job_status, count(*) AS rows, count(DISTINCT job_s1_no) AS jobs
FROM job_filings WHERE job_status IS NULL OR job_status NOT IN (SELECT status_code FROM job_status_codes)
GROUP BY job_status"""
_DECIMAL_SQL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
RAW_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS with_text,
        count(*) FILTER (WHERE {c} IS NOT NULL AND {bad}) AS unparsable,
        min({c}) FILTER (WHERE {c} IS NOT NULL AND {bad}) AS sample_value
    FROM job_filings"""
    for c, bad in [
        ("pre_filing_date", f"({date_sql('pre_filing_date')}) IS NULL"),
        ("latest_action_date", f"({date_sql('latest_action_date')}) IS NULL"),
        ("approved", f"({date_sql('approved')}) IS NULL"),
        ("initial_cost", f"({cost_sql('initial_cost')}) IS NULL"),
        ("latitude", f"NOT regexp_matches(latitude, {_DECIMAL_SQL})"),
        ("longitude", f"NOT regexp_matches(longitude, {_DECIMAL_SQL})"),
    ]
)
TAX_LOT_ADDRESS_VARIANTS_SQL = over_full_build("""SELECT borough, block, lot,
    count(DISTINCT (house_number, street_name, latitude, longitude)) AS variants, count(*) AS filings
FROM staged WHERE borough IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL
GROUP BY borough, block, lot HAVING count(DISTINCT (house_number, street_name, latitude, longitude)) > 1""")
TOP_TAX_LOTS_SQL = over_full_build(""", lots AS (
    SELECT borough, block, lot, count(DISTINCT job_id) AS jobs, count(*) AS filings FROM staged GROUP BY borough, block, lot),
ranked AS (SELECT *, rank() OVER (ORDER BY jobs DESC) AS rnk FROM lots),
cut AS (SELECT jobs FROM lots ORDER BY jobs DESC LIMIT 1 OFFSET 19)
SELECT borough, block, lot, jobs, filings, CAST(rnk AS INTEGER) AS rank FROM ranked
WHERE jobs >= coalesce((SELECT jobs FROM cut), (SELECT min(jobs) FROM lots))""")
JOB_NUMBER_ROLLUP_SQL = over_full_build(f""", latest_staged AS (
    SELECT * FROM staged WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {STAGED_ORDER}) = 1)
SELECT l.job_number, count(*) AS filings, sum(l.initial_cost) AS total_cost,
    min(l.filing_date) AS first_filing_date, max(l.latest_action_date) AS last_action_date,
    count(*) FILTER (WHERE c.is_approved) AS approved_filings,
    count(*) FILTER (WHERE c.is_active) AS active_filings
FROM latest_staged l LEFT JOIN job_status_codes c ON l.job_status_code = c.status_code
GROUP BY l.job_number""")
