"""Data checks fire on planted violations; metric names and synonyms resolve (all rows made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from permitflow.operators import metrics


def test_metric_names_and_synonyms(spark):
    rep = spark.createDataFrame(
        [("1", "QUEENS", True, True, 10), ("2", "QUEENS", False, None, None), (None, None, True, False, 4)],
        "job_id string, borough string, is_at_risk boolean, is_approved boolean, days_to_approval int",
    )
    out = metrics.metric_query(rep, ["job count", "delay rate", "average approval time"], ["boro"],
                               order_by=[("total_jobs", True)])
    got = {r["borough"]: (r["total_jobs"], r["at_risk_rate"], r["avg_days_to_approval"]) for r in out.collect()}
    assert got == {"QUEENS": (2, 50.0, 10.0), None: (0, 100.0, 4.0)}
    with pytest.raises(KeyError):
        metrics.metric_query(rep, ["no such metric"], ["borough"])
    with pytest.raises(KeyError):
        metrics.metric_query(rep, ["total_jobs"], ["no such dimension"])
    filtered = metrics.metric_query(rep, ["total_jobs"], [], where=F.col("is_at_risk"))
    assert filtered.first()["total_jobs"] == 1


def test_adhoc_sql_names_the_table(spark):
    rep = spark.createDataFrame([("1", "QUEENS", True)], "job_id string, borough string, is_at_risk boolean")
    out = metrics.adhoc_sql(spark, rep, "SELECT borough, count(*) AS n FROM reporting GROUP BY borough")
    assert [tuple(r) for r in out.collect()] == [("QUEENS", 1)]
