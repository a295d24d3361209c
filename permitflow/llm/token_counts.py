"""Token counts of texts under a byte-pair vocabulary, without making the tokens.

Byte-pair merging repeatedly joins the adjacent pair of lowest rank. Each join
takes one symbol away, so the count is the number of initial symbols less the
number of joins. No vocabulary piece spans the end of a word or of a run of
punctuation, so these merge apart, and each distinct one is merged once.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"  # how the vocabulary writes a space; the two are the same to it
CACHED_WORDS = 600_000
MODEL_FILE = "piece_bpe_32k.model"
# Letters and digits, or anything else, each with the spaces before it. No piece reaches from one run into the next
# (load() checks it; a superscript two makes a piece with a full stop, so it counts as punctuation).
RUNS = re.compile(r" *(?:[^\W_²]+|(?:[^ \w]|[_²])+)| +")


@dataclass(frozen=True)
class PieceVocabulary:
    """Merge ranks by piece; single characters outside it cost one token per UTF-8 byte."""

    ranks: dict[str, float]

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a sentencepiece BPE model with byte fallback."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ranks = {model.id_to_piece(i).replace(SPACE_MARK, " "): -model.get_score(i) for i in plain}
        if any(not RUNS.fullmatch(p) for p in ranks):
            raise ValueError("the vocabulary has pieces that span words, so words can't be merged apart")
        if any(c not in ranks for p in ranks for c in p):
            raise ValueError("the vocabulary has pieces of characters that are no pieces themselves")
        return cls(ranks)


def default_model(folder: str | None = None) -> str:
    """Path of the default vocabulary in `folder`, or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def merged_count(word: str, ranks: dict[str, float]) -> int:
    """Symbols left of `word` when no adjacent pair makes a known piece any more."""
    symbols: list[str] = list(word)
    end = count = len(symbols)
    if not ranks.keys() >= set(symbols):
        count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[p], i, p) for i in range(end - 1) if (p := symbols[i] + symbols[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = after[left]
        if right >= end or not symbols[left] or symbols[left] + symbols[right] != piece:
            continue  # one side has been merged since
        count -= 1
        symbols[left], symbols[right] = piece, ""
        after[left] = follow = after[right]
        if follow < end:
            before[follow] = left
            if (p := piece + symbols[follow]) in ranks:
                heapq.heappush(heap, (ranks[p], left, p))
        if (lead := before[left]) >= 0 and (p := symbols[lead] + piece) in ranks:
            heapq.heappush(heap, (ranks[p], lead, p))
    return count


class WordCounts(dict):
    """Token count by word, merged on first use; starts afresh when full, to bound memory."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = merged_count(word, self.ranks)
        return count


def count_tokens(text: str, counts: WordCounts) -> int:
    """Tokens of a whole text; like the library, a text that isn't empty starts with a space."""
    if not text:
        return 0
    ranks = counts.ranks
    spaced = " " + text.replace(SPACE_MARK, " ")
    lines = spaced.split("\n") if "\n" not in ranks else [spaced]
    total = len(lines) - 1  # a character outside the vocabulary joins nothing
    for line in lines:
        total += sum(map(counts.__getitem__, RUNS.findall(line)))
    return total


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, `n_bytes` (UTF-8), `n_tokens`, and whether they exceed `limit`.

    A null text counts as empty and has no tokens. Ids may be null or
    repeated; other columns are ignored. The vocabulary, a few hundred
    kilobytes, is read on Spark's driver and broadcast.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(PieceVocabulary.load(model_path).ranks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for batch in batches:
            texts = batch.column(1)
            tokens = [count_tokens(t.as_py() or "", counts) for t in texts]
            size = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
