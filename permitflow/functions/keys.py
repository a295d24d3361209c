"""Surrogate keys shared by the dimensions and the fact.

The fact computes its foreign keys with the same expression the dimensions
use, so it needs no join to find them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.functions._col import as_col
from permitflow.sources.schemas import RAW_COLUMNS

LOCATION_COLUMNS = ("borough", "block", "lot", "house_number", "street_name", "latitude", "longitude")
COORDINATES = ("latitude", "longitude")
JOB_TYPE_COLUMNS = ("job_type_code", "building_type", "existing_occupancy", "proposed_occupancy")


def surrogate_key(*columns) -> Column:
    """MD5 hex of the parts, each as its length, a colon and its text; a NULL part is `n`.

    The lengths tell where each part ends, so different parts never read alike.
    """
    texts = [as_col(c).cast("string") for c in columns]
    return F.md5(F.concat(*(F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("n")) for t in texts)))


def location_key() -> Column:
    """Key of an address with coordinates; adding zero makes -0.0 the 0.0 that grouping takes it for."""
    return surrogate_key(*(F.col(c) + F.lit(0.0) if c in COORDINATES else c for c in LOCATION_COLUMNS))


def job_type_key() -> Column:
    return surrogate_key(*JOB_TYPE_COLUMNS)


def content_digest() -> Column:
    """SHA-256 of a raw filing without its run date, as 32 bytes; NULL equals NULL and nothing else."""
    content = F.to_json(F.struct(*(c for c in RAW_COLUMNS if c != "dobrundate")))
    return F.unhex(F.sha2(content, 256))
