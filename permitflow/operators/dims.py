"""Dimensions of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitflow.functions.audit import audit_stamp, mark_literal
from permitflow.functions.calendar import calendar_parts, day_name, is_weekend, month_name, period_start
from permitflow.functions.keys import JOB_TYPE_COLUMNS, LOCATION_COLUMNS, job_type_key, location_key
from permitflow.functions.rules import COST_TIERS, STATUS_FLAGS, job_type_description
from permitflow.operators.build_sql import (
    DIM_COST_BUCKET_SELECT,
    DIM_DATE_SELECT,
    dim_job_type_select,
    dim_location_select,
    over_full_build,
    over_last_run,
)
from permitflow.operators.merge import high_water_mark, merge_upsert

CALENDAR_START = dt.date(2000, 1, 1)

COST_BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("cost_bucket", T.StringType(), False),
        T.StructField("sort_order", T.IntegerType(), False),
        T.StructField("min_cost", T.IntegerType(), True),
        T.StructField("max_cost", T.IntegerType(), True),
    ]
)

DIM_LOCATION_COLUMNS = ("location_key",) + LOCATION_COLUMNS + ("load_timestamp", "update_timestamp")
DIM_JOB_TYPE_COLUMNS = (
    "job_type_key",
    "job_type_code",
    "job_type_description",
    "building_type",
    "existing_occupancy",
    "proposed_occupancy",
    "load_timestamp",
    "update_timestamp",
)


def dim_job_status(lookup: DataFrame) -> DataFrame:
    """The status lookup as a dimension, its nine columns unchanged."""
    return lookup.select("status_code", "status_description", "stage_group", *STATUS_FLAGS)


def dim_cost_bucket(spark: SparkSession) -> DataFrame:
    """The four cost tiers with their order and bounds; the top tier is open."""
    return spark.createDataFrame([tuple(t) for t in COST_TIERS], COST_BUCKET_SCHEMA)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from `start` up to but excluding `end`, column date_day."""
    n = (end - start).days
    return spark.range(max(n, 0)).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_day")
    )


def calendar_end(as_of: dt.date) -> dt.date:
    """One year past the as-of date (29 February falls back to 28)."""
    try:
        return as_of.replace(year=as_of.year + 1)
    except ValueError:
        return as_of.replace(year=as_of.year + 1, day=28)


def dim_date(spark: SparkSession, as_of: dt.date | str, start: dt.date = CALENDAR_START) -> DataFrame:
    """Calendar from 2000-01-01 to one year past the as-of date, end excluded."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    spine = date_spine(spark, start, calendar_end(as_of))
    parts = calendar_parts("date_day")
    return spine.select(
        F.col("date_day").alias("date_key"),
        "date_day",
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        month_name("date_day").alias("month_name"),
        parts["day_of_month"].alias("day_of_month"),
        day_name("date_day").alias("day_name"),
        is_weekend("date_day").alias("is_weekend"),
        period_start("date_day", "month").alias("month_start_date"),
        period_start("date_day", "year").alias("year_start_date"),
    )


def dim_location(enriched: DataFrame, run_ts=None) -> DataFrame:
    """One row per distinct address-and-coordinates tuple, NULL equal to NULL.

    The group-by aggregates map-side first, so a lot that carries a large
    share of all rows is reduced to one partial row per task before the
    shuffle.
    """
    g = enriched.groupBy(*LOCATION_COLUMNS).agg(F.max("load_timestamp").alias("load_timestamp"))
    return g.select(
        location_key().alias("location_key"),
        *LOCATION_COLUMNS,
        "load_timestamp",
        audit_stamp(run_ts).alias("update_timestamp"),
    )


def dim_job_type(enriched: DataFrame, run_ts=None) -> DataFrame:
    """One row per distinct type, building and occupancy combination."""
    g = enriched.groupBy(*JOB_TYPE_COLUMNS).agg(F.max("load_timestamp").alias("load_timestamp"))
    return g.select(
        job_type_key().alias("job_type_key"),
        "job_type_code",
        job_type_description("job_type_code").alias("job_type_description"),
        "building_type",
        "existing_occupancy",
        "proposed_occupancy",
        "load_timestamp",
        audit_stamp(run_ts).alias("update_timestamp"),
    )


def _new_groups(enriched: DataFrame, mark) -> DataFrame:
    # A group's greatest load time is above the mark exactly when one of its
    # rows is, and then that greatest time comes from such a row. Filtering
    # rows before grouping therefore gives the same groups and times while
    # reading only the new rows' groups.
    return enriched.filter(F.col("load_timestamp") > mark_literal(mark))


def dim_location_increment(
    enriched: DataFrame, prior: DataFrame, run_ts=None, mark=None, partitions: int | None = None
) -> DataFrame:
    """Merge locations newer than the dimension's mark; NULL boroughs are skipped.

    New locations go to `partitions` partitions by key if given, as a table stored in that many buckets needs.
    """
    if mark is None:
        mark = high_water_mark(prior)
    new = dim_location(_new_groups(enriched, mark), run_ts).filter(F.col("borough").isNotNull())
    if partitions:
        new = new.repartition(partitions, "location_key")
    return merge_upsert(prior.select(*DIM_LOCATION_COLUMNS), new, "location_key")


def dim_job_type_increment(enriched: DataFrame, prior: DataFrame, run_ts=None, mark=None) -> DataFrame:
    """Merge job types newer than the dimension's mark; NULL type codes are skipped."""
    if mark is None:
        mark = high_water_mark(prior)
    new = dim_job_type(_new_groups(enriched, mark), run_ts).filter(F.col("job_type_code").isNotNull())
    return merge_upsert(prior.select(*DIM_JOB_TYPE_COLUMNS), new, "job_type_key")


# Reference SQL (DuckDB, over job_filings and job_status_codes).
DIM_JOB_STATUS_SQL = "SELECT * FROM job_status_codes"
DIM_COST_BUCKET_SQL = DIM_COST_BUCKET_SELECT
DIM_DATE_SQL = DIM_DATE_SELECT
DIM_LOCATION_SQL = over_full_build("SELECT * FROM dim_location")
DIM_JOB_TYPE_SQL = over_full_build("SELECT * FROM dim_job_type")

# After the last delivery's run: groups over the whole enriched table whose
# greatest load time passes the prior dimension's mark replace or join it.
DIM_LOCATION_INCREMENT_SQL = over_last_run(
    """, new_groups AS (
        SELECT * FROM (""" + dim_location_select("n_enriched") + """) g
        WHERE load_timestamp > coalesce((SELECT max(load_timestamp) FROM p_dim_location), TIMESTAMP '1900-01-01')
          AND borough IS NOT NULL)
    SELECT * FROM p_dim_location WHERE location_key NOT IN (SELECT location_key FROM new_groups)
    UNION ALL SELECT * FROM new_groups"""
)
DIM_JOB_TYPE_INCREMENT_SQL = over_last_run(
    """, new_groups AS (
        SELECT * FROM (""" + dim_job_type_select("n_enriched") + """) g
        WHERE load_timestamp > coalesce((SELECT max(load_timestamp) FROM p_dim_job_type), TIMESTAMP '1900-01-01')
          AND job_type_code IS NOT NULL)
    SELECT * FROM p_dim_job_type WHERE job_type_key NOT IN (SELECT job_type_key FROM new_groups)
    UNION ALL SELECT * FROM new_groups"""
)
