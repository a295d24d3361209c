"""Stored tables: what a write leaves behind."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

from permitflow.plans.warehouse import Warehouse
from permitflow.session import SHUFFLE_CLEANUP_KEY


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_writes_free_their_shuffle_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    before = _shuffle_files(spark)
    setting = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    frames = [spark.range(1000).repartition(4, "id") for _ in range(3)]
    with ThreadPoolExecutor(3) as pool:
        paths = list(pool.map(lambda df: wh.write(df, "numbers"), frames))
    for _ in range(40):  # files are removed in the background
        if _shuffle_files(spark) <= before:
            break
        time.sleep(0.5)
    assert _shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == setting
    assert [wh.read(path).count() for path in paths] == [1000] * 3


def test_joins_on_the_bucket_key_shuffle_only_the_other_side(spark, scratch):
    wh = Warehouse(spark, scratch)
    path = wh.write_buckets(spark.range(1000), "numbers", "id", 4)
    joined = wh.read(path).join(spark.range(500, 1500).repartition(4, "id"), "id", "full_outer")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert joined.count() == 1500
    assert Warehouse(spark, scratch).read(path).count() == 1000
    wh.drop(path)
    assert not os.path.exists(path)
