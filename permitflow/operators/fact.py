"""The fact table: the current version of each filing with its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from permitflow.functions.keys import job_type_key, location_key
from permitflow.operators.build_sql import fact_select, latest_select, over_full_build, over_last_run
from permitflow.operators.merge import high_water_mark, latest_per_key, merge_upsert, sync_schema, version_order
from permitflow.sources.schemas import ENRICHED_COLUMNS, FACT_COLUMNS


def latest_enriched(enriched: DataFrame, partitions: int | None = None) -> DataFrame:
    """Latest version of each non-NULL job id; every NULL-id row kept."""
    cols = [c for c in ENRICHED_COLUMNS if c in enriched.columns]
    return latest_per_key(enriched, "job_id", version_order(cols, "job_id"), keep_null_keys=True, partitions=partitions)


def fact_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows in fact form; keys are rehashed, not joined."""
    return enriched.select(
        "job_id",
        location_key().alias("location_key"),
        job_type_key().alias("job_type_key"),
        *[c for c in FACT_COLUMNS if c not in ("job_id", "location_key", "job_type_key")],
    )


def fact_filings(enriched: DataFrame, partitions: int | None = None) -> DataFrame:
    """Full build of the fact: one row per job id, plus NULL-id rows."""
    return fact_rows(latest_enriched(enriched, partitions))


def fact_batch(enriched: DataFrame, mark, partitions: int | None = None) -> DataFrame:
    """The rows an incremental run merges: above the fact's mark, latest per job."""
    from permitflow.operators.merge import high_water_filter

    return fact_filings(high_water_filter(enriched, mark), partitions)


def fact_increment(enriched: DataFrame, prior: DataFrame, mark=None, partitions: int | None = None) -> DataFrame:
    """Upsert the latest new version of each filing into the fact.

    The prior fact first follows the batch's column set, then batch rows
    replace prior rows with the same job id; other prior rows stay.
    """
    if mark is None:
        mark = high_water_mark(prior)
    batch = fact_batch(enriched, mark, partitions)
    return merge_upsert(sync_schema(prior, batch), batch, "job_id")


# Reference SQL (DuckDB, over job_filings and job_status_codes).
FACT_FILINGS_SQL = over_full_build("SELECT * FROM fact_filings")
FACT_INCREMENT_SQL = over_last_run(
    """, batch AS (""" + fact_select("(" + latest_select("(SELECT * FROM n_enriched WHERE load_timestamp > "
    "coalesce((SELECT max(load_timestamp) FROM p_fact), TIMESTAMP '1900-01-01'))") + ")") + """)
    SELECT * FROM p_fact WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM batch WHERE job_id IS NOT NULL)
    UNION ALL SELECT * FROM batch"""
)
