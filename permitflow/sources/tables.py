"""Readers for the raw filings and the status lookup."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.sources.schemas import RAW_COLUMNS, RAW_FILINGS_SCHEMA, STATUS_CODES_SCHEMA

# The seed status lookup: code, description, stage, then the six flags
# (active, approved, permit issued, completed, disapproved, suspended).
# Used when no lookup table is supplied.
STATUS_CODES = (
    ("A", "PRE-FILING", "PRE_FILING", True, False, False, False, False, False),
    ("F", "APPLICATION ASSIGNED TO PLAN EXAMINER", "IN_REVIEW", True, False, False, False, False, False),
    ("H", "PLAN EXAM - IN PROCESS", "IN_REVIEW", True, False, False, False, False, False),
    ("K", "PLAN EXAM - PARTIAL APPROVAL", "IN_REVIEW", True, False, False, False, False, False),
    ("B", "APPLICATION PROCESSED-PART-NO PAYMENT", "IN_REVIEW", True, False, False, False, False, False),
    ("C", "APPLICATION PROCESSED - PAYMENT ONLY", "IN_REVIEW", True, False, False, False, False, False),
    ("E", "APPLICATION PROCESSED - NO PLAN EXAM", "IN_REVIEW", True, False, False, False, False, False),
    ("P", "PLAN EXAM - APPROVED", "APPROVED", True, True, False, False, False, False),
    ("D", "APPLICATION PROCESSED - ENTIRE", "APPROVED", True, True, False, False, False, False),
    ("Q", "PERMIT ISSUED - PARTIAL JOB", "PERMIT_ISSUED", True, True, True, False, False, False),
    ("R", "PERMIT ISSUED - ENTIRE JOB/WORK", "PERMIT_ISSUED", True, True, True, False, False, False),
    ("X", "SIGNED OFF", "COMPLETED", False, True, True, True, False, False),
    ("U", "COMPLETED", "COMPLETED", False, True, True, True, False, False),
    ("J", "PLAN EXAM - DISAPPROVED", "DISAPPROVED", False, False, False, False, True, False),
    ("3", "SUSPENDED", "SUSPENDED", False, False, False, False, False, True),
)

FILINGS_TABLE = "job_filings"
STATUS_TABLE = "job_status_codes"
CSV_FILES_TABLE = "filing_csv_files"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def scan_filings(spark: SparkSession, path: str) -> DataFrame:
    """Raw filings from Parquet, projected to the 21 declared columns.

    The declared schema is applied at the scan, so only those columns are
    read and each has the declared type.
    """
    return spark.read.schema(RAW_FILINGS_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_filings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw filings table of a folder of Parquet tables."""
    return scan_filings(spark, table_path(folder, FILINGS_TABLE))


def read_status_codes(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """The status lookup: from `folder` when given, else the built-in codes."""
    if folder is None:
        return spark.createDataFrame(list(STATUS_CODES), STATUS_CODES_SCHEMA)
    return spark.read.schema(STATUS_CODES_SCHEMA).parquet(table_path(folder, STATUS_TABLE))


def read_status_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """A user's status lookup file, CSV with a header, typed on read."""
    return spark.read.schema(STATUS_CODES_SCHEMA).option("header", True).csv(path)


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The table of raw CSV export files: one row per file, name and body."""
    return spark.read.parquet(table_path(folder, CSV_FILES_TABLE)).select("file_name", "body")


def run_date(dobrundate) -> F.Column:
    """Delivery run date text (MM/DD/YYYY) as a date."""
    from permitflow.functions.parsing import parse_us_date

    return parse_us_date(dobrundate)
