"""Session settings: where builds write, and the run's audit and as-of values."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

RUN_TS_KEY = "permitflow.runTimestamp"
AS_OF_KEY = "permitflow.asOfDate"
WAREHOUSE_KEY = "permitflow.warehouseDir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Close of the reporting period the bundled deliveries (07/2023 to 06/2024)
# belong to: builds stamp their audit columns with this time and date their
# calendar and trend from this day, unless the session sets its own.
PERIOD_RUN_TS = "2024-07-01 00:00:00"
PERIOD_AS_OF = "2024-06-30"


@dataclass(frozen=True)
class RunSettings:
    run_ts: str = PERIOD_RUN_TS
    as_of: str = PERIOD_AS_OF


def run_settings(spark: SparkSession) -> RunSettings:
    """Audit time and as-of date from the session, or the period defaults."""
    conf = spark.conf
    return RunSettings(
        run_ts=conf.get(RUN_TS_KEY, PERIOD_RUN_TS) or PERIOD_RUN_TS,
        as_of=conf.get(AS_OF_KEY, PERIOD_AS_OF) or PERIOD_AS_OF,
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The folder builds and stream checkpoints write under.

    Taken from `permitflow.warehouseDir`, else from `spark.checkpoint.dir`,
    which on a cluster names shared storage every executor can reach. Only a
    local session without either setting gets a fresh temporary folder of
    its own, which is then recorded as the session's checkpoint folder.
    """
    conf = spark.conf
    root = conf.get(WAREHOUSE_KEY, None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running builds on a cluster")
        root = tempfile.mkdtemp(prefix="permitflow-")
        spark.sparkContext.setCheckpointDir(root)
    conf.set(WAREHOUSE_KEY, root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one job run."""
    return os.path.join(shared_root(spark), "permitflow", f"{name}-{uuid.uuid4().hex[:12]}")


# Files that a task may write side by side, so that it needn't sort its rows by folder first.
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_freeing = threading.Lock()
_open_blocks: list[str | None] = []  # one per open block; the first holds the session's own setting


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries started within the block drop their shuffle files as soon as they end.

    Blocks of several threads may overlap; the last one restores the setting.
    """
    with _freeing:
        _open_blocks.append(_open_blocks[0] if _open_blocks else spark.conf.get(SHUFFLE_CLEANUP_KEY, None))
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _freeing:
            before = _open_blocks.pop()
            if not _open_blocks and before is None:
                spark.conf.unset(SHUFFLE_CLEANUP_KEY)
            elif not _open_blocks:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


@contextmanager
def files_side_by_side(spark: SparkSession, files: int) -> Iterator[None]:
    """Partitioned writes within the block keep up to `files` files open per task instead of sorting its rows."""
    before = spark.conf.get(OPEN_FILES_KEY, None)
    spark.conf.set(OPEN_FILES_KEY, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_KEY)
        else:
            spark.conf.set(OPEN_FILES_KEY, before)
