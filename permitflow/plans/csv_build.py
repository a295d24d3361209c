"""From CSV export files to the reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.plans.build import BuildState, full_build
from permitflow.plans.warehouse import Warehouse
from permitflow.session import RunSettings
from permitflow.sources.csv_files import ingest_csv_bodies


def build_from_csv(spark: SparkSession, files: DataFrame, lookup: DataFrame, wh: Warehouse, settings: RunSettings) -> BuildState:
    """Load whole CSV files (file_name, body) and build every layer from their rows.

    Accepted rows and quarantined records are each stored as a table first, so files are parsed for
    the rows once. All rows get the run's time as their load time.
    """
    found = ingest_csv_bodies(files, settings.run_ts)
    raw = wh.read(wh.write(found.accepted, "job_filings"))
    wh.write(found.quarantined, "quarantine")
    return full_build(spark, raw, lookup, wh, settings)
