"""Stages of the corpus pipeline: functions of (spark, docs, folder) over the columns of `documents`.

All but the last return the columns they get. Rows travel as one value beside
the text, so other columns may have any name and hold nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.llm.decontamination import benchmark_hits, hit_words, is_contaminated
from permitflow.llm.personal_data import found_personal_data, redacted
from permitflow.llm.sampled_pieces import sampled_pieces
from permitflow.llm.shingle_join import Likeness, shingle_components
from permitflow.llm.storage import sized, stored
from permitflow.llm.token_counts import default_model
from permitflow.llm.toxicity import fit_toxicity, toxicity


def _whole_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the severity model, fitted on the folder's labels, takes for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity(_whole_rows(docs), model, id_col="row").filter(~F.col("toxic")).select("id.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies (four fifths of their 5-word shingles shared), keep the least doc_id.

    Rows with the same doc_id stay or go together; those equal in every column
    become one. A row without a doc_id stays.
    """
    found = shingle_components(docs, Likeness(words=5, part=80)).filter("id is not null").groupBy("id")
    ids = stored(found.agg(F.min((F.col("id") != F.col("component_id")).cast("int")).alias("later"), F.count("*").alias("rows")), "near-copies")
    kept = docs.join(sized(stored(ids.filter("later = 1").select(F.col("id").alias("doc_id")), "dropped-copies")), "doc_id", "left_anti")
    repeated = ids.filter("later = 0 and rows > 1").select(F.col("id").alias("doc_id"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates())
    return kept.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which at least a twentieth comes from benchmark items."""
    hits = benchmark_hits(_whole_rows(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row")
    return hits.filter(~is_contaminated(hit_words(), F.col("n_words"))).select("id.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the text by its kind in brackets; n_chars follows the text."""
    found = found_personal_data(_whole_rows(docs), id_col="row")
    text = redacted(F.col("id.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.when(F.size("spans") > 0, F.length(text).cast("long")).otherwise(F.col("id.n_chars"))}
    return found.select(*(changed.get(c, F.col("id")[c]).alias(c) for c in docs.columns))


def sample_segmentations(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add two different random segmentations of each text, seeded by its doc_id; they replace a column of that name."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id")
    found = sampled_pieces(rows, default_model(), id_col="row", text_col=None, seed_col="doc_id")
    return found.select(*(F.col("id")[c].alias(c) for c in docs.columns if c != "segmentations"), "segmentations")
