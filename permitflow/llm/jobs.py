"""Corpus jobs: each reads the text tables of a folder and returns a DataFrame.

Every job takes `(spark, folder)`, where `folder` holds `documents.parquet`
(doc_id, text, lang, source, n_chars), `pages.parquet` (page_id, url, html),
`benchmark.parquet` (item_id, text) and `labels.parquet` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.llm.compression_quality import compression_quality
from permitflow.llm.decontamination import benchmark_hits, hit_words, is_contaminated
from permitflow.llm.host_reputation import UrlRule, filter_urls, host_reputation, page_outcomes
from permitflow.llm.page_text import page_text
from permitflow.llm.personal_data import KINDS, described_spans, found_personal_data
from permitflow.llm.repeated_passages import repeated_passages
from permitflow.llm.sampled_pieces import sampled_pieces
from permitflow.llm.shingle_join import Likeness, shingle_components
from permitflow.llm.token_counts import default_model, token_counts
from permitflow.llm.toxicity import fit_toxicity, toxicity

URL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's text tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics per document, and whether it passes the base rules and the compression bands."""
    seen = compression_quality(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return seen.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "bad_chunk_share"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and which exceed a context of 4,096 tokens."""
    return token_counts(table(spark, folder, "documents"), default_model()).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark windows, the items they come from, and the verdict."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    rows = hits.withColumn("n_hit", hit_words())
    return rows.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = table(spark, folder, "pages")
    texts = page_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url, by rule or else by its host's labelled pages."""
    pages = table(spark, folder, "pages")
    outcomes = page_outcomes(pages, table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_urls(pages, host_reputation(outcomes), URL_RULES).withColumnRenamed("id", "page_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles, directly or over others."""
    found = shingle_components(table(spark, folder, "documents"), Likeness(words=3, part=90))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, from the labelled ones, and which count as toxic."""
    docs = table(spark, folder, "documents")
    return toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels"))).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict finds counted by kind, and all spans to redact."""
    docs = table(spark, folder, "documents")
    found = found_personal_data(docs)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(described_spans("base").cast("binary"), 256).alias("base_sha256"), described_spans("spans").alias("spans"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different random segmentations of every document into vocabulary pieces, each decoded again and compared."""
    return sampled_pieces(table(spark, folder, "documents"), default_model()).withColumnRenamed("id", "doc_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with another, with their words' places."""
    return repeated_passages(table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), F.col("other_id").alias("other_doc_id"), "spans")
