"""CSV ingest and export of raw filings.

A CSV file is one row with its name and whole text, so files spread over
tasks and no file's records are gathered anywhere else. JVM regular
expressions split it into records and fields, and its own header says which
column a field belongs to, whatever the order. Records that the header or the quoting
rules don't fit are quarantined with their file name and whole text; nothing is skipped.

Export writes gzip CSV parts with a header in each, kept under a cap on
estimated uncompressed bytes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from permitflow.functions.audit import audit_stamp
from permitflow.sources.schemas import RAW_COLUMNS, RAW_TEXT_COLUMNS

# A record with its line end (LF or CR LF, or the end of the text). Quoted sections may hold
# commas, doubled quotes and line breaks. If a quote is never closed, all the rest is one record.
# Possessive quantifiers keep the matcher from backtracking on long fields.
RECORD_PATTERN = r'(?s)(?!\z)(?:[^"\r\n]++|\r(?!\n)|"(?:[^"]++|"")*+")*+(?:\r?\n|\z)|.++'
# One field after its leading comma: a quoted section or plain text.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'

CSV_CAP_BYTES = 100 * 1024 * 1024


@dataclass
class Ingested:
    accepted: DataFrame
    quarantined: DataFrame


def _unquote(field):
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    text = F.when(field.startswith('"') & field.endswith('"') & (F.length(field) >= 2), inner).otherwise(field)
    return F.nullif(text, F.lit(""))


def _written_fields(record):
    """Fields as written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _records():
    """The records of `body` without their line ends; the last one counts with or without one."""
    found = F.regexp_extract_all("body", F.lit(RECORD_PATTERN), F.lit(0))
    return F.transform(found, lambda record: F.regexp_replace(record, r"\r?\n\z", ""))


def split_records(files: DataFrame) -> DataFrame:
    """One row per record: file name, the header's fields, record number (0 = header), text and fields as written."""
    split = files.select("file_name", _records().alias("records"))
    header = F.transform(_written_fields(F.try_element_at("records", F.lit(1))), _unquote)
    return split.select("file_name", header.alias("header"), F.posexplode("records").alias("record_no", "record")).withColumn("written", _written_fields(F.col("record")))


def ingest_csv_bodies(files: DataFrame, load_ts=None, columns=RAW_TEXT_COLUMNS) -> Ingested:
    """Parse whole CSV files held as text into raw filing rows.

    `files` has columns file_name and body. An empty field is NULL and all other text
    is kept exactly. Header-only files yield nothing. A record is accepted if it has a field
    per column, each plain or wholly quoted, and if its file's header names every column.
    """
    data = split_records(files).filter("record_no > 0")
    # Fields and commas add up to the record unless some text is neither plain nor quoted.
    whole = F.length(F.array_join("written", ",")) == F.length("record")
    named = F.size(F.array_except(F.array(*[F.lit(c) for c in columns]), "header")) == 0
    fits = (F.size("written") == len(columns)) & (F.size("header") == len(columns)) & whole & named
    accepted = data.filter(fits).withColumn("fields", F.transform("written", _unquote)).select(
        *[F.get("fields", F.array_position("header", c).cast("int") - 1).alias(c) for c in columns],
        F.col("file_name").alias("source_file"),
        audit_stamp(load_ts).alias("load_timestamp"),
    )
    quarantined = data.filter(~fits).select(F.col("file_name").alias("source_file"), "record_no", "record", F.size("written").alias("field_count"))
    return Ingested(accepted, quarantined)


def ingest_csv(spark: SparkSession, paths, load_ts=None, columns=RAW_TEXT_COLUMNS) -> Ingested:
    """Read CSV files (UTF-8, header, gzip allowed) into raw filing rows.

    A file is read whole by one task, which suits files of up to some hundred
    megabytes, such as `export_csv_parts` writes.
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    return ingest_csv_bodies(files, load_ts, columns)


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def export_csv_parts(df: DataFrame, path: str, cap_bytes: int = CSV_CAP_BYTES) -> str:
    """Write `df` as gzip CSV parts under `path`, each with the header and within the cap.

    A row's estimate is its fields joined by commas plus a line end, in UTF-8
    bytes. Rows per part follow from the widest row, so rows more than twice as wide as
    the average are written apart, by their own average: one huge row doesn't make
    all parts small. Only these two numbers reach Spark's driver.

    Each task writes its own parts, so the export runs in parallel; gzip
    parts are not splittable on read, so keeping many parts keeps reads
    parallel too. Text is written exactly: the writer's trimming is turned off.
    """
    text = _as_text(df)
    header = sum(len(c.encode("utf-8")) + 1 for c in text.columns)
    width = F.octet_length(F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in text.columns])) + F.lit(1)
    written = 0
    while True:
        rest = text.filter(width > written)
        average, widest = rest.agg(F.avg(width), F.max(width)).first()
        widest = widest or 1
        upto = min(widest, int(2 * (average or 1)))
        (
            rest.filter(width <= upto)
            .write.mode("append" if written else "errorifexists")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("compression", "gzip")
            .option("maxRecordsPerFile", max(1, (cap_bytes - header) // upto))
            .csv(path)
        )
        if upto >= widest:
            return path
        written = upto


def read_csv_parts(spark: SparkSession, path: str, columns=RAW_COLUMNS) -> DataFrame:
    """Read exported parts back as text; empty and NULL both read as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def part_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written part with its estimated size (header plus rows)."""
    df = spark.read.text(os.path.join(path, "*.csv.gz"), wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file"), F.octet_length("value").alias("bytes"))
