"""Quality rule: reject texts that compress too well or hardly at all.

Repetitive text compresses to few bytes per character, and noise to nearly as many
bytes as it had. The lower limit counts characters, as letters of two or three bytes
would otherwise pass for repetition; the upper one counts bytes, as one sign of such a
script can hold a whole word. Both limits depend on length, since short texts compress
less. A text is judged as a whole and in fixed chunks, so that a long text of
repetitive parts fails even where the parts differ from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.words import SPACED, shingles, text_chunks, words_of

# From this many characters on: least compressed bytes per character, greatest compressed share of
# the bytes. Licences, package readmes and other documentation lie inside, but for about one
# in a hundred (tables, change logs); texts under 100 characters always pass.
BANDS = [
    (100, 0.40, 1.20),
    (250, 0.40, 0.90),
    (500, 0.33, 0.80),
    (1_000, 0.24, 0.72),
    (2_000, 0.22, 0.68),
    (4_000, 0.19, 0.65),
    (8_000, 0.15, 0.65),
    (20_000, 0.12, 0.65),
]
CHUNK = 4_096
MOST_BAD_CHUNKS = 0.5
LEVEL = 3
SYMBOLS = b"#*$%&|<>"

SCHEMA = "id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunk_share double, in_band boolean"


def within_band(characters: int, n_bytes: int, compressed: int, bands: list[tuple[int, float, float]] = BANDS) -> bool:
    """Whether a text of this length may compress to this size."""
    fits = True
    for least, low, high in bands:
        if characters < least:
            break
        fits = low * characters <= compressed <= high * n_bytes
    return fits


def fits_band(text: np.ndarray, packer: zstandard.ZstdCompressor) -> tuple[int, bool]:
    """Compressed size of UTF-8 bytes, and whether it is within the band."""
    size = len(packer.compress(text))
    return size, within_band(int(np.count_nonzero((text & 0xC0) != 0x80)), len(text), size)


def repeated_words(words: np.ndarray) -> int:
    """Words inside any 3-word window that is found twice or more in the text."""
    if len(words) < 4:
        return 0
    _, which, times = np.unique(shingles(words, 3), return_inverse=True, return_counts=True)
    again = times[which] > 1
    if not again.any():
        return 0
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(words) - 2 + k] |= again
    return int(covered.sum())


def measure_text(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[int, float | None, float, bool]:
    """Repeated lines, compressed share, share of chunks out of band, and the verdict."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeats = len(lines) - len(set(lines))
    if not text:
        return repeats, None, 0.0, True
    data = np.frombuffer(text, np.uint8)
    size, fits = fits_band(data, packer)
    bad = 0.0
    if len(data) > CHUNK:
        starts = range(0, len(data) - CHUNK + 1, CHUNK)
        parts = [data[i : i + CHUNK] for i in starts]
        if len(data) % CHUNK:  # the end, as a whole chunk that overlaps the last
            parts.append(data[-CHUNK:])
        bad = sum(not fits_band(part, packer)[1] for part in parts) / len(parts)
    return repeats, size / len(data), bad, fits and bad <= MOST_BAD_CHUNKS


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=LEVEL)
    is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
    is_word = SPACED.is_word
    for batch in batches:
        for begin, end, chunk in text_chunks(batch.column(1)):
            words = words_of(chunk, SPACED)
            seen = [measure_text(chunk.text_bytes(i), packer) for i in range(len(chunk))]
            dup, ratio, bad, fits = zip(*seen)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(begin, end - begin),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(chunk.per_text(is_word[chunk.data] & ((chunk.data & 0xC0) != 0x80)), pa.int64()),
                    pa.array(chunk.per_text(is_symbol[chunk.data]), pa.int64()),
                    pa.array(dup, pa.int64()),
                    pa.array([repeated_words(words.of(i)) for i in range(len(chunk))], pa.int64()),
                    pa.array(ratio, pa.float64()),
                    pa.array(bad, pa.float64()),
                    pa.array(fits, pa.bool_()),
                ],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunk_share", "in_band"],
            )


def compression_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: text statistics, compressed share and `in_band`.

    Words are runs of anything but ASCII white space. A null text counts as
    empty: no words, a null `ratio`, and in band, since there is nothing to
    judge. Ids may be null or repeated; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_measured, SCHEMA.format(id=rows.schema["id"].dataType.simpleString()))
