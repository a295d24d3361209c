"""Sketch-based estimates: percentiles and distinct counts per group.

Spark's percentile and HyperLogLog sketches are mergeable partial
aggregates, so each group is summarised map-side and only sketches are
shuffled; no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy for percentiles: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def approx_review_days_percentiles(reporting: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile review days per borough."""
    d = F.col("days_in_review")
    return reporting.groupBy("borough").agg(
        F.count(d).alias("n"),
        F.percentile_approx(d, 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx(d, 0.9, accuracy).cast("int").alias("p90_days"),
    )


def approx_cost_percentiles_by_type(reporting: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Cost quartiles and the 99th percentile per job type description."""
    c = F.col("initial_cost")
    qs = {"p25_cost": 0.25, "p50_cost": 0.5, "p75_cost": 0.75, "p99_cost": 0.99}
    return reporting.groupBy("job_type_description").agg(
        F.count(c).alias("n"),
        *[F.percentile_approx(c, q, accuracy).cast("decimal(38,0)").alias(k) for k, q in qs.items()],
    )


def approx_distinct_tax_lots(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (block, lot) pairs and distinct job ids per borough.

    A (block, lot) pair is counted as a struct, so a NULL part is a value of
    its own rather than dropping the row.
    """
    return staged.groupBy("borough").agg(
        F.approx_count_distinct(F.struct("block", "lot"), rsd).alias("tax_lots"),
        F.approx_count_distinct("job_id", rsd).alias("jobs"),
    )
