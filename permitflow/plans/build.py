"""Full and incremental builds of the star schema, and the replay of deliveries.

A full build stages and enriches every raw row, builds the five dimensions
and the fact, and flattens them into the reporting table. An incremental
run appends the rows above each table's high-water mark to the staging and
enriched history, merges the dimensions and the fact on their keys, and
rebuilds the reporting table. Each written table is read back from its
files, which cuts the lineage between steps.

A run changes few rows of a large fact or location dimension. Such a table is
stored as a base and a table of changes, both in buckets by key: a run merges its
rows into the changes, and readers get the base with the changes merged into it.
The base is written anew once the changes have grown to half of it, so that what
all runs write and shuffle grows with their own rows, not with the whole table times
the number of runs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.audit import EMPTY_MARK
from permitflow.operators.dims import (
    dim_cost_bucket,
    dim_date,
    dim_job_status,
    dim_job_type,
    dim_job_type_increment,
    dim_location,
    dim_location_increment,
)
from permitflow.operators.enrich import enrich_filings, enrich_increment
from permitflow.operators.fact import fact_filings, fact_increment
from permitflow.operators.merge import merge_upsert
from permitflow.operators.reporting import reporting_table
from permitflow.operators.staging import stage_filings, stage_increment
from permitflow.plans.warehouse import Warehouse, later, max_timestamp_text
from permitflow.session import RunSettings
from permitflow.sources.tables import run_date

ALL_TABLES = (
    "staging",
    "enriched",
    "dim_location",
    "dim_job_type",
    "dim_job_status",
    "dim_date",
    "dim_cost_bucket",
    "fact",
    "reporting",
)
REWRITTEN_TABLES = ("dim_location", "dim_job_type", "fact", "reporting")  # by every incremental run
FACT_TABLES = ("staging", "enriched", "fact")

CHANGED_APART = {"fact": "job_id", "dim_location": "location_key"}  # tables that grow with the filings, and their keys
LARGE = 16 << 20  # bytes from which such a table is stored as a base and its changes
BUCKETS = 64


class BuildState:
    """The tables after a committed run, with their marks."""

    def __init__(self, wh: Warehouse, state: dict, run_key: str | None = None):
        self.wh = wh
        self.state = state
        self.run_key = run_key

    def table(self, name: str) -> DataFrame:
        entry = self.state[name]
        if isinstance(entry, list):
            return self.wh.read([e["path"] for e in entry])
        base = self.wh.read(entry["path"])
        return merge_upsert(base, self.wh.read(entry["changes"]), CHANGED_APART[name]) if "changes" in entry else base

    def changes(self, name: str) -> DataFrame:
        """What runs have merged into a table since its base was written."""
        entry = self.state[name]
        return self.wh.read(entry["changes"]) if "changes" in entry else self.wh.read(entry["path"]).limit(0)

    def folders(self, name: str) -> set[str]:
        """The folders of a table that runs merge into."""
        entry = self.state.get(name, {})
        return {entry[part] for part in ("path", "changes") if part in entry}

    def history_above(self, name: str, mark: str | None) -> DataFrame:
        """Rows of an append-only table from the batches that hold rows above `mark`.

        Each batch records its greatest load time, so batches entirely at or
        below the mark are never read.
        """
        entries = self.state[name]
        keep = [e["path"] for e in entries if e["max_ts"] is not None and (mark is None or e["max_ts"] > mark)]
        if not keep:
            keep = [entries[0]["path"]]
        return self.wh.read(keep)

    def mark(self, name: str) -> str | None:
        return self.state["marks"].get(name)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.table("dim_date"),
            "dim_location": self.table("dim_location"),
            "dim_job_type": self.table("dim_job_type"),
            "dim_cost_bucket": self.table("dim_cost_bucket"),
            "dim_job_status": self.table("dim_job_status"),
            "fact_filings": self.table("fact"),
        }


def _write_all(wh: Warehouse, frames: dict[str, DataFrame], large: Collection[str] = ()) -> dict[str, str]:
    """Write independent tables as concurrent Spark jobs, those in `large` in buckets; returns each table's new folder.

    The writes share no state, so submitting them together lets their small
    stages interleave on the executors instead of waiting on each other.
    """

    def write(name: str, df: DataFrame) -> str:
        return wh.write_buckets(df, name, CHANGED_APART[name], BUCKETS) if name in large else wh.write(df, name)

    if len(frames) <= 1:
        return {name: write(name, df) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def _collect_marks(parts: dict[str, DataFrame]) -> dict[str, str | None]:
    """Resolve several one-row mark frames with a single job."""
    if not parts:
        return {}
    frames = [df.select(F.lit(k).alias("k"), "m") for k, df in parts.items()]
    rows = reduce(DataFrame.unionByName, frames).collect()
    return {r["k"]: r["m"] for r in rows}


def full_build(
    spark: SparkSession,
    raw: DataFrame,
    lookup: DataFrame,
    wh: Warehouse,
    settings: RunSettings,
    seq: int = 0,
    run_key: str = "full",
    tables: Sequence[str] = ALL_TABLES,
    runs_follow: bool = False,
) -> BuildState:
    """Build every layer from `raw` with no mark and no validity filter.

    `tables` names the layers to build; staging is always built, and the
    enriched table whenever a later layer is wanted. Staging and enriched
    rows are written together; the dimensions and the fact are then built
    from the enriched table as written, together; the reporting table and
    the marks follow, and the manifest is written last. If `runs_follow`, large
    tables are stored so that incremental runs can change them cheaply.
    """
    ts = settings.run_ts
    st: dict = {"marks": {}}
    want_enriched = any(t in tables for t in ALL_TABLES if t != "staging")
    staged = stage_filings(raw, ts)
    first = {"staging": staged}
    if want_enriched:
        first["enriched"] = enrich_filings(staged, lookup, ts)
    written = _write_all(wh, first)
    st["staging"] = [{"path": written["staging"], "max_ts": None}]
    frames: dict[str, DataFrame] = {}
    large = CHANGED_APART if runs_follow and wh.size(written["staging"]) >= LARGE else ()
    partitions = BUCKETS if large else None
    if want_enriched:
        st["enriched"] = [{"path": written["enriched"], "max_ts": None}]
        enriched = wh.read(written["enriched"])
        if "dim_location" in tables:
            locations = dim_location(enriched, ts)
            frames["dim_location"] = locations.repartition(partitions, "location_key") if large else locations
        if "dim_job_type" in tables:
            frames["dim_job_type"] = dim_job_type(enriched, ts)
        if "fact" in tables or "reporting" in tables:
            frames["fact"] = fact_filings(enriched, partitions)
    if "dim_job_status" in tables:
        frames["dim_job_status"] = dim_job_status(lookup)
    if "dim_date" in tables:
        frames["dim_date"] = dim_date(spark, settings.as_of)
    if "dim_cost_bucket" in tables:
        frames["dim_cost_bucket"] = dim_cost_bucket(spark)
    for name, path in _write_all(wh, frames, large).items():
        st[name] = {"path": path}
    # A full build keeps every staged row in the enriched table and in the
    # dimensions, and the latest row of each job in the fact, so every mark
    # is the greatest staged load time.
    state = BuildState(wh, st, run_key)
    got = _finish(state, lookup, tables, {"staging": max_timestamp_text(wh.read(written["staging"]))})
    m = got["staging"]
    st["staging"][0]["max_ts"] = m
    st["marks"]["staging"] = m
    if want_enriched:
        st["enriched"][0]["max_ts"] = m
        for name in ("enriched", "dim_location", "dim_job_type", "fact"):
            if name in st:
                st["marks"][name] = m
    wh.commit(seq, run_key, st)
    return state


def _finish(state: BuildState, lookup: DataFrame, tables, marks: dict[str, DataFrame]) -> dict:
    """Write the reporting table and resolve the run's marks, as two concurrent jobs."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        rep = pool.submit(_write_reporting, state, lookup) if "reporting" in tables else None
        got = pool.submit(_collect_marks, marks)
        if rep is not None:
            state.state["reporting"] = {"path": rep.result()}
        return got.result()


def _write_reporting(state: BuildState, lookup: DataFrame) -> str:
    status = state.table("dim_job_status") if "dim_job_status" in state.state else dim_job_status(lookup)
    rep = reporting_table(state.table("fact"), state.table("dim_location"), state.table("dim_job_type"), status)
    return state.wh.write(rep, "reporting")


def incremental_run(
    spark: SparkSession,
    prior: BuildState,
    source: DataFrame,
    lookup: DataFrame,
    settings: RunSettings,
    seq: int,
    run_key: str,
    tables: Sequence[str] = ALL_TABLES,
    keep_pending: bool = False,
) -> BuildState:
    """One incremental load of `source` against the tables `prior` left.

    Every mark used is the one `prior` recorded, resolved before anything is
    written. The staging batch is written first, the only step that reads
    `source`. The enriched batch, the merged dimensions and the merged fact
    are then written together from it and the prior tables; the reporting
    table and the new marks follow, and the manifest is written last. The
    staging mark is the greatest staged load time; the
    enriched, dimension and fact marks are each their own table's greatest
    load time.
    """
    wh = prior.wh
    ts = settings.run_ts
    old = prior.state
    st: dict = {k: v for k, v in old.items() if k != "marks"}
    st["marks"] = dict(old["marks"])
    marks = old["marks"]

    def above(name: str, mark, batch: DataFrame) -> DataFrame:
        # Rows of an append-only table above `mark`: this run's batch and
        # any earlier batch whose greatest load time passes the mark.
        keep = [e["path"] for e in old[name] if e["max_ts"] is not None and (mark is None or e["max_ts"] > mark)]
        return batch if not keep else wh.read(keep).unionByName(batch)

    staged_path = wh.write(stage_increment(source, marks.get("staging") or EMPTY_MARK, ts), "staging")
    staged_batch = wh.read(staged_path)
    frames: dict[str, DataFrame] = {}
    large, apart = _large_tables(prior, wh.size(staged_path))

    def merged_into(name: str) -> DataFrame:
        return prior.changes(name) if name in apart else prior.table(name)

    want_enriched = any(t in tables for t in ALL_TABLES if t != "staging")
    if want_enriched:
        em = marks.get("enriched")
        enriched_batch = enrich_increment(above("staging", em, staged_batch), lookup, em or EMPTY_MARK, ts, keep_pending)
        frames["enriched"] = enriched_batch
        if "dim_location" in tables:
            m = marks.get("dim_location")
            frames["dim_location"] = dim_location_increment(
                above("enriched", m, enriched_batch),
                merged_into("dim_location"),
                ts,
                mark=m or EMPTY_MARK,
                partitions=BUCKETS if "dim_location" in large else None,
            )
        if "dim_job_type" in tables:
            m = marks.get("dim_job_type")
            frames["dim_job_type"] = dim_job_type_increment(
                above("enriched", m, enriched_batch), prior.table("dim_job_type"), ts, mark=m or EMPTY_MARK
            )
        if "fact" in tables or "reporting" in tables:
            m = marks.get("fact")
            frames["fact"] = fact_increment(
                above("enriched", m, enriched_batch),
                merged_into("fact"),
                mark=m or EMPTY_MARK,
                partitions=BUCKETS if "fact" in large else None,
            )
    written = _write_all(wh, frames, large)
    st["staging"] = old["staging"] + [{"path": staged_path, "max_ts": None}]
    pending = {"staging": max_timestamp_text(staged_batch)}
    if want_enriched:
        st["enriched"] = old["enriched"] + [{"path": written["enriched"], "max_ts": None}]
        pending["enriched"] = max_timestamp_text(wh.read(written["enriched"]))
    for name in ("dim_location", "dim_job_type", "fact"):
        if name in written:
            st[name] = {"path": old[name]["path"], "changes": written[name]} if name in apart else {"path": written[name]}
            if name != "fact":
                pending[name] = max_timestamp_text(wh.read(written[name]))
    state = BuildState(wh, st, run_key)
    got = _finish(state, lookup, tables, pending)
    st["staging"][-1]["max_ts"] = got["staging"]
    st["marks"]["staging"] = later(marks.get("staging"), got["staging"])
    if want_enriched:
        st["enriched"][-1]["max_ts"] = got["enriched"]
        st["marks"]["enriched"] = later(marks.get("enriched"), got["enriched"])
        for name in ("dim_location", "dim_job_type"):
            if name in got:
                st["marks"][name] = later(marks.get(name), got[name])
        if "fact" in written:
            # The fact batch is every enriched row above the fact's mark,
            # latest per job, so the fact's new mark is the enriched table's
            # greatest load time.
            st["marks"]["fact"] = later(marks.get("fact"), st["marks"]["enriched"])
    wh.commit(seq, run_key, st)
    return state


def _large_tables(prior: BuildState, batch_bytes: int) -> tuple[set[str], set[str]]:
    """Of the tables that runs change, the large ones, and those of them whose base a run of this size leaves as it is."""
    large, apart = set(), set()
    for name in CHANGED_APART.keys() & prior.state.keys():
        entry = prior.state[name]
        base = prior.wh.size(entry["path"])
        changes = batch_bytes + (prior.wh.size(entry["changes"]) if "changes" in entry else 0)
        if base + changes >= LARGE:
            large.add(name)
            if 2 * changes < base:
                apart.add(name)
    return large, apart


def delivery_texts(raw: DataFrame) -> dict:
    """Run dates, oldest first, each with the few spellings it is delivered in."""
    d = run_date("dobrundate")
    spelled = F.collect_set(F.when(d.isNotNull(), F.col("dobrundate")))
    return {r["d"]: r["texts"] for r in raw.groupBy(d.alias("d")).agg(spelled.alias("texts")).orderBy("d").collect()}


def delivery_runs(raw: DataFrame) -> list:
    """Distinct delivery run dates, oldest first (one small list per delivery)."""
    return list(delivery_texts(raw))


def one_delivery(raw: DataFrame, d, texts: Sequence[str]) -> DataFrame:
    """Rows of run date `d`, by its spellings as delivered, so that the scan can skip other deliveries."""
    return raw.filter(run_date("dobrundate").isNull()) if d is None else raw.filter(F.col("dobrundate").isin(*texts))


def run_key_of(d) -> str:
    return "none" if d is None else d.strftime("%Y%m%d")


def replay(
    spark: SparkSession,
    raw: DataFrame,
    lookup: DataFrame,
    wh: Warehouse,
    settings: RunSettings,
    tables: Sequence[str] = ALL_TABLES,
    stop_after: int | None = None,
    history: Sequence[str] = ALL_TABLES,
) -> list[BuildState]:
    """Load each delivery in run order: the first as a full build, the rest incrementally.

    Runs already committed in `wh` are skipped, so a replay after a stop
    resumes at the first run not fully loaded, and replaying a loaded run
    changes nothing. Each run reads only its own delivery: every row of an
    earlier delivery was either loaded or rejected then, and the marks only
    grow, so it would be rejected again. `stop_after` ends the replay after
    that many runs (for resuming later). Every run rewrites the merged tables
    and the reporting table; of those not named in `history`, a version is
    deleted once the next run is committed.
    """
    done = {r["seq"]: r for r in wh.runs()}
    states: list[BuildState] = []
    state: BuildState | None = None
    for i, (d, texts) in enumerate(delivery_texts(raw).items()):
        if stop_after is not None and i >= stop_after:
            break
        key = run_key_of(d)
        if i in done:
            if done[i]["run_key"] != key:
                raise ValueError(f"run {i} was committed for delivery {done[i]['run_key']}, not {key}")
            state = BuildState(wh, done[i]["state"], key)
            states.append(state)
            continue
        delivery = one_delivery(raw, d, texts)
        if state is None:
            state = full_build(spark, delivery, lookup, wh, settings, seq=i, run_key=key, tables=tables, runs_follow=True)
        else:
            prior = state
            state = incremental_run(spark, prior, delivery, lookup, settings, seq=i, run_key=key, tables=tables)
            for name in REWRITTEN_TABLES:
                if name not in history:
                    for folder in prior.folders(name) - state.folders(name):
                        wh.drop(folder)
        states.append(state)
    return states
