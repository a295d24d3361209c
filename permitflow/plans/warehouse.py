"""A folder of build outputs with a commit record per run.

Every table write goes to a new folder and is never changed afterwards.
A run becomes visible only when its manifest, written last, exists; the
manifest names the folders that make up each table after that run and the
high-water marks the next run starts from. A run that stops half way
leaves folders no manifest names, so a retry simply writes new ones, and a
run whose manifest exists is never loaded twice.

Manifests are written and read through Spark, so the folder may live on
any file system Spark can reach.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.session import shuffles_freed

MANIFEST_SCHEMA = "seq int, run_key string, state string"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[str, object] = {}
        self._buckets: dict[str, str] = {}  # names of bucketed tables by folder

    def new_path(self, table: str) -> str:
        return os.path.join(self.root, "tables", table, uuid.uuid4().hex)

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Write a new version folder of `table`, free the shuffle files behind it, and return its path."""
        path = self.new_path(table)
        # Keys are hashes in hexadecimal digits, which the default codec stores whole.
        w = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        with shuffles_freed(self.spark):
            w.parquet(path)
        self._schemas[path] = df.schema
        return path

    def write_buckets(self, df: DataFrame, table: str, key: str, buckets: int) -> str:
        """As `write`, with the rows dealt into buckets by `key`, so that joins on it needn't shuffle them again.

        Only this object knows the buckets; others read the folder as any table.
        """
        path = self.new_path(table)
        name = f"{table}_{os.path.basename(path)}"
        with shuffles_freed(self.spark):
            df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name, format="parquet")
        self._schemas[path] = df.schema
        self._buckets[path] = name
        return path

    def read(self, path: str | list[str]) -> DataFrame:
        """Read table folders back; a schema this warehouse wrote is reused, not inferred."""
        if isinstance(path, str) and path in self._buckets:
            return self.spark.table(self._buckets[path])
        paths = [path] if isinstance(path, str) else list(path)
        known = {self._schemas.get(p) for p in paths}
        if len(known) == 1 and None not in known:
            return self.spark.read.schema(known.pop()).parquet(*paths)
        return self.spark.read.parquet(*paths)

    def size(self, path: str) -> int:
        """Bytes of a table folder's files."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()

    def drop(self, path: str) -> None:
        """Delete a version folder, if this warehouse object has written it."""
        if path in self._buckets:
            self.spark.sql(f"DROP TABLE {self._buckets.pop(path)}")
        if self._schemas.pop(path, None) is not None:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def commit(self, seq: int, run_key: str, state: dict) -> None:
        """Record a finished run; its tables become the current ones."""
        row = [(seq, run_key, json.dumps(state, sort_keys=True))]
        path = os.path.join(self.root, "runs", f"{seq:06d}-{run_key}-{uuid.uuid4().hex[:8]}")
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)

    def runs(self) -> list[dict]:
        """Committed runs, oldest first, each with seq, run_key and state.

        Only the small manifests are read; a retried sequence number keeps
        its first commit.
        """
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(self.root, "runs", "*")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        seen: dict[int, dict] = {}
        for r in sorted(rows, key=lambda r: (r["seq"], r["run_key"])):
            seen.setdefault(r["seq"], {"seq": r["seq"], "run_key": r["run_key"], "state": json.loads(r["state"])})
        return [seen[k] for k in sorted(seen)]


def max_timestamp_text(df: DataFrame, column: str = "load_timestamp") -> DataFrame:
    """One-row frame with the column's greatest value as text, NULL if none."""
    return df.agg(F.date_format(F.max(column), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m"))


def later(a: str | None, b: str | None) -> str | None:
    """The later of two mark texts (same fixed format), ignoring NULLs."""
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None
