"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.session import fresh_folder, shuffles_freed

# Rows of one or two numbers that may be broadcast: at most about 30 MB.
BROADCAST_ROWS = 1_000_000


def _written(df: DataFrame, folder: str) -> DataFrame:
    spark: SparkSession = df.sparkSession
    with shuffles_freed(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet in a new folder of shared storage, and read again.

    The rows survive lost executors and later steps don't compute them again,
    so the shuffle files behind them are freed at once.
    """
    return _written(df, fresh_folder(df.sparkSession, name))


class Scratch:
    """Stored tables that are needed only until a later table is stored.

    `drop` removes the folders that this object has written, and no others.
    Results that outlive it must be `stored` before.
    """

    def __init__(self) -> None:
        self._folders: list[tuple[SparkSession, str]] = []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(df.sparkSession, name)
        self._folders.append((df.sparkSession, folder))
        return _written(df, folder)

    def drop(self) -> None:
        while self._folders:
            spark, folder = self._folders.pop()
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast if it has at most `rows` rows, else as it is.

    `df` should be a stored table of a few numbers per row, so that counting
    it is cheap. Beyond the bound Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= rows else df
