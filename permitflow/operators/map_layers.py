"""Map cells at several zoom levels, so that a map can show every job and not a sample of points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.operators.build_sql import over_full_build

LEVELS = (1, 2, 3)  # decimals of a degree that a cell's side has


def map_layers(reporting: DataFrame) -> DataFrame:
    """Jobs, jobs at risk and cost per zoom level, cell and stage.

    A cell is named by its south-west corner. Coordinates are exact decimals, so one on an
    edge is its own corner. Jobs are counted in the finest cells, in a single scan;
    the coarser cells add these up.
    """
    finest = max(LEVELS)
    corner = {f"cell_{c}": F.floor(F.col(c).cast("decimal(12,6)"), F.lit(finest)) for c in ("latitude", "longitude")}
    cells = (
        reporting.dropna(subset=["latitude", "longitude"])
        .withColumns(corner)
        .groupBy(*corner, "stage_group")
        .agg(F.count("*").alias("jobs"), F.count_if("is_at_risk").alias("at_risk_jobs"), F.sum("initial_cost").alias("total_cost"))
    )

    def at(level: int):
        return F.struct(F.lit(level).alias("level"), *(F.floor(c, F.lit(level)).cast("decimal(9,3)").alias(c) for c in corner))

    zoomed = cells.select(F.explode(F.array(*(at(level) for level in LEVELS))).alias("cell"), "stage_group", "jobs", "at_risk_jobs", "total_cost")
    return (
        zoomed.groupBy("cell", "stage_group")
        .agg(F.sum("jobs").alias("jobs"), F.sum("at_risk_jobs").alias("at_risk_jobs"), F.sum("total_cost").cast("decimal(38,0)").alias("total_cost"))
        .select("cell.*", "stage_group", "jobs", "at_risk_jobs", "total_cost")
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
def _corner_sql(c: str) -> str:
    return f"CAST(floor(CAST({c} AS DECIMAL(12,6)) * power(10, level)::INT) / power(10, level) AS DECIMAL(9,3)) AS cell_{c}"


MAP_LAYERS_SQL = over_full_build(
    f"""SELECT level, {_corner_sql('latitude')}, {_corner_sql('longitude')}, stage_group, count(*) AS jobs,
    count(*) FILTER (WHERE is_at_risk) AS at_risk_jobs, sum(initial_cost) AS total_cost
FROM reporting, (VALUES (1), (2), (3)) levels(level)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""
)
