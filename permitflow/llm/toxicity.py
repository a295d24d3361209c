"""Toxicity grades by cumulative-link ordinal regression over sparse text features.

A text's grade runs from 0, not toxic, to 3. One weight vector scores the text
and ordered thresholds cut the score into grades: the chance of grade k or more
is the logistic function of the score less the k-th threshold. Features are
words and their first letters, so that inflected and compound insults count.
The expected grade is the text's severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.storage import sized, stored
from permitflow.llm.words import ALPHANUMERIC_FOLDED, TextChunk, text_chunks, words_of

SAMPLE_DOCS = 8_000  # labelled documents that the model is fitted on, at most
FEATURES = 1_000  # words and prefixes that tell toxic from other documents best
PREFIX_BYTES = (4, 5, 6, 7, 8)
GRADES = 3
TOXIC_CHANCE = 0.4  # of grade 1 or more, from which a document counts as toxic


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights, and the grades' thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the chance of each grade from 1 on, or more."""
        return logistic(scores[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, feature hash) for the words of a chunk, then for their prefixes of each size."""
    words = words_of(chunk, ALPHANUMERIC_FOLDED)
    text = np.repeat(np.arange(len(chunk)), np.diff(words.first))
    yield text, words.hashes
    for size in PREFIX_BYTES:
        which, hashes = words.prefixes(size)
        yield text[which], hashes


def feature_values(chunk: TextChunk, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) for the given sorted features that occur in each text."""
    found = []
    for text, hashes in text_features(chunk):
        if len(features):
            place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            hit = features[place] == hashes
            found.append(text[hit] * len(features) + place[hit])
    pair, times = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
    return pair // max(1, len(features)), pair % max(1, len(features)), np.log1p(times)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int = GRADES, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of greatest likelihood, by gradient steps with momentum (Adam)."""
    share = [np.clip((grade >= k).mean(), 1e-4, 1 - 1e-4) for k in range(1, grades + 1)]
    first = np.log(1 / np.array(share) - 1)
    at = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])  # gaps as logarithms keep the order
    mean, square, n = np.zeros_like(at), np.zeros_like(at), x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(at[n + 1 :])
        cuts = at[n] + np.concatenate([[0], np.cumsum(gaps)])
        above = logistic((x @ at[:n])[:, None] - cuts)
        above = np.column_stack([np.ones(len(x)), above, np.zeros(len(x))])
        rows = np.arange(len(x))
        low, high = above[rows, grade], above[rows, grade + 1]
        chance = np.maximum(low - high, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = -(slope_low - slope_high) / len(x)
        by_cut = np.zeros(grades + 2)
        np.add.at(by_cut, grade, slope_low / len(x))
        np.add.at(by_cut, grade + 1, -slope_high / len(x))
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([x.T @ by_score + penalty * at[:n], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        at = at - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at[:n], at[n] + np.concatenate([[0], np.cumsum(np.exp(at[n + 1 :]))])


def graded(x: np.ndarray, toxic: np.ndarray, telling: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades from yes-or-no labels: toxic texts in equal parts by how much telling vocabulary they have."""
    strength = x @ telling
    cuts = np.quantile(strength[toxic], np.arange(1, grades) / grades) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, strength), 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on at most `sample_docs` labelled documents, those whose ids have the least hashes.

    `labels` has the id and `toxic` (0 or 1); null labels are left out. Words
    are counted per task before the shuffle; Spark's driver gets the chosen
    features and their counts in the sample only. Without labels of both kinds
    nothing is toxic.
    """
    known = labels.filter("toxic is not null").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).filter("id is not null")
    sample = stored(known.orderBy(F.xxhash64("id"), "toxic").limit(sample_docs), "labelled-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sized(sample), "id").select("toxic", "text")
    texts = stored(texts.filter("text is not null"), "labelled-texts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, chunk in text_chunks(batch.column(1)):
                toxic = batch.column(0).slice(begin, end - begin).to_numpy()
                held = []
                for text, hashes in text_features(chunk):
                    order = np.lexsort([hashes, text])
                    text, hashes = text[order], hashes[order]
                    new = np.ones(len(text), bool)
                    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                    held.append((toxic[text[new]], hashes[new]))
                marks, features = (np.concatenate(x) for x in zip(*held))
                feature, which = np.unique(features, return_inverse=True)
                bad = np.bincount(which, marks, len(feature)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), pa.array(bad), pa.array(np.bincount(which, minlength=len(feature)))], names=["feature", "toxic", "docs"])

    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not (n_toxic and n_clean):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, 30.0))
    sums = texts.mapInArrow(counted, "feature long, toxic long, docs long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    overall = F.col("docs") / (n_toxic + n_clean)
    contrast = (F.col("toxic") / n_toxic - (F.col("docs") - F.col("toxic")) / n_clean) / F.sqrt(overall * (1 - overall) + 1e-3)
    best = sums.filter("docs > 1").select("feature", contrast.alias("contrast")).orderBy(F.abs("contrast").desc(), "feature").limit(FEATURES).collect()
    features = np.array([r.feature for r in best], np.int64).view(np.uint64)
    order = np.argsort(features)
    features, contrasts = features[order], np.array([r.contrast for r in best])[order]

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, chunk in text_chunks(batch.column(1)):
                text, feature, value = feature_values(chunk, features)
                ends = np.searchsorted(text, np.arange(len(chunk) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.ListArray.from_arrays(pa.array(ends), pa.array(feature)), pa.ListArray.from_arrays(pa.array(ends), pa.array(value))],
                    names=["toxic", "features", "counts"],
                )

    rows = texts.mapInArrow(valued, "toxic int, features array<long>, counts array<double>").toArrow().combine_chunks()
    x = np.zeros((rows.num_rows, len(features)))
    lists = rows.column("features").combine_chunks()
    x[np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = rows.column("counts").combine_chunks().flatten().to_numpy()
    grade = graded(x, rows.column("toxic").to_numpy() == 1, np.maximum(contrasts, 0))
    weights, thresholds = fit_ordinal(x, grade)
    return ToxicityModel(features, weights, thresholds)


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, `severity` (expected grade), `toxic_chance` and the verdict `toxic`.

    A null text counts as empty: it has the severity of a text without any of
    the features. Ids may be null or repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for begin, end, chunk in text_chunks(batch.column(1)):
                text, feature, value = feature_values(chunk, fitted.features)
                scores = np.bincount(text, fitted.weights[feature] * value if len(text) else None, len(chunk))
                chances = fitted.chances(scores)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(chances.sum(1)), pa.array(chances[:, 0])], names=["id", "severity", "toxic_chance"])

    out = rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, severity double, toxic_chance double")
    return out.withColumn("toxic", F.col("toxic_chance") >= TOXIC_CHANCE)
