"""Prepare a text corpus for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.llm import stages
from permitflow.llm.storage import stored

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("keep one of near copies", stages.keep_one_of_near_copies),
    ("drop contaminated documents", stages.drop_contaminated),
    ("redact personal data", stages.redact_personal_data),
    ("sample segmentations", stages.sample_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents, storing the rows between stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
