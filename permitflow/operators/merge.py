"""Generic current-state operators: latest version, high-water marks, upserts.

All of them take column names, so they work on any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.functions.audit import EMPTY_MARK, mark_literal
from permitflow.operators.build_sql import STAGED_ORDER, over_full_build, over_last_run, staged_select


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], keep_null_keys: bool = True, partitions: int | None = None
) -> DataFrame:
    """One row per non-NULL key: the greatest by `order`, descending, NULLs last.

    `order` lists the tie-breaking columns; listing every column makes the
    choice deterministic and lets exact repeats collapse. NULL keys never
    match one another: with `keep_null_keys` each such row is kept as its
    own row, otherwise they are dropped.

    Rows are dealt by key before they are ranked. Ranking each input file's rows
    first would send fewer of them, but sort the file whole, in memory that grows
    with it. They go to `partitions` partitions if given, as a table stored in that
    many buckets needs. NULL keys bypass the window altogether and are never funnelled
    into one partition.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    keyed = (
        df.filter(F.col(key).isNotNull())
        .repartition(*(c for c in (partitions, key) if c))
        .withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
    if not keep_null_keys:
        return keyed
    return keyed.unionByName(df.filter(F.col(key).isNull()))


def version_order(columns: Sequence[str], key: str) -> list[str]:
    """Latest-version order: load time, latest action, then the rest in table order."""
    first = ["load_timestamp", "latest_action_date"]
    return first + [c for c in columns if c not in first and c != key]


def high_water_mark(target: DataFrame | None, column: str = "load_timestamp", default: str | None = EMPTY_MARK):
    """Greatest value of `column` in `target`, resolved to a Python value.

    Only one scalar reaches Spark's driver. An empty or missing target gives
    `default`.
    """
    if target is None:
        return default
    v = target.agg(F.max(column).alias("m")).collect()[0]["m"]
    return default if v is None else v


def high_water_filter(source: DataFrame, mark, column: str = "load_timestamp") -> DataFrame:
    """Rows strictly above a resolved mark; NULL values never pass."""
    return source.filter(F.col(column) > mark_literal(mark))


def sync_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Project `target` onto the batch's columns and types.

    Columns new in the batch are added as typed NULLs, columns the batch no
    longer has are dropped, and changed types are followed with a cast.
    """
    have = set(target.columns)
    cols = []
    for f in batch.schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def merge_upsert(target: DataFrame, batch: DataFrame, key: str, sync: bool = False) -> DataFrame:
    """Type-1 merge: a batch row replaces the target row with its key whole.

    Target rows whose key is not in the batch stay (NULL keys included, since
    NULL matches nothing); batch rows with new keys are inserted; nothing is
    deleted. The batch must hold one row per non-NULL key. With `sync` the
    target first follows the batch's schema.
    """
    if sync:
        target = sync_schema(target, batch)
    keys = batch.select(key).filter(F.col(key).isNotNull())
    # Rows without a key stay out of the join, where they would all go to one task.
    kept = target.filter(F.col(key).isNotNull()).join(keys, on=key, how="left_anti")
    kept = kept.unionByName(target.filter(F.col(key).isNull()))
    return kept.unionByName(batch.select(*target.columns) if not sync else batch)


# Reference SQL (DuckDB, over job_filings and job_status_codes).
HIGH_WATER_FILTER_SQL = over_last_run(
    "SELECT * FROM job_filings WHERE load_timestamp > coalesce((SELECT max(load_timestamp) FROM prior_raw), TIMESTAMP '1900-01-01')"
)
LATEST_VERSION_PER_JOB_SQL = over_full_build(
    f"SELECT * FROM staged WHERE job_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {STAGED_ORDER}) = 1"
)
MERGE_UPSERT_SQL = over_last_run(
    f""", target AS (SELECT * FROM p_staged WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {STAGED_ORDER}) = 1),
    batch AS (SELECT * FROM ({staged_select('last_raw')}) b WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {STAGED_ORDER}) = 1)
    SELECT * FROM target WHERE job_id NOT IN (SELECT job_id FROM batch)
    UNION ALL SELECT * FROM batch"""
)
