"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Words of all texts are counted, and every two frequent ones that are a single
insertion, deletion or replacement apart are found. A word's form is its near
word that is most frequent, if that is several times as frequent as the word.

Near words agree from the start up to the edit and from the end back to it.
So the lengths of their common prefix and suffix add up to the longer word's
length less one, or more. As one of the two covers half of the shorter word,
words are dealt into groups by their first and by their last half. In a group,
blocks of words are laid out as matrices of code points, padded to one width, and
every two blocks are compared as wholes.

Defined results: null and empty texts have no words. Repeated rows count each
time. Words without near words have no form and are their own root. Equally
frequent near words are told apart by code-point order. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.llm.storage import stored

LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of a group that are laid out together. Larger groups are cut into blocks of this size.
BLOCK = 2048
# Code points compared at once.
CELLS = 1 << 22


@dataclass(frozen=True)
class Frequent:
    """Which words count: code points and occurrences at least, and how much more frequent a form must be."""

    letters: int = 6
    times: int = 5
    ratio: int = 5


def words_of(texts: DataFrame, which: Frequent = Frequent()) -> DataFrame:
    """One row per long enough word of column `text`, A-Z in lower case; other columns are repeated."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{which.letters},}}+"), F.lit(0))
    words = texts.select(*(c for c in texts.columns if c not in ("text", "word")), F.explode(runs).alias("word"))
    # lower() is fast but folds accented letters, too, so it serves ASCII words only.
    is_ascii = F.octet_length("word") == F.length("word")
    return words.withColumn("word", F.when(is_ascii, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def word_counts(words: DataFrame, which: Frequent) -> DataFrame:
    """`word` and `n`, its rows, for each frequent word."""
    counts = words.filter(F.length("word") >= which.letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= which.times)


def _halves(word: Column) -> Column:
    """Groups that a word belongs to, by each length that the shorter word of a pair may have.

    A word is the shorter one, or as long as the other, in `length`, and the longer one in `length - 1`.
    """
    groups = []
    for less in (0, 1):
        length = F.length(word) - less
        half = F.floor(length / 2).cast("int")
        groups += [F.struct(length.alias("length"), F.lit(side).alias("side"), part.alias("half")) for side, part in (("first", F.left(word, half)), ("last", F.right(word, half)))]
    return F.array(*groups)


def _tiles(words: DataFrame, block: int) -> DataFrame:
    """Each word once for every pair of blocks that it takes part in.

    `tile` is a group's length, side and half, and the numbers of the two blocks; `own` is the word's.
    """
    members = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("group"))
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = members.join(sizes, "group").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tile = F.concat_ws("/", "group.length", "group.side", "group.half", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select("group", "own", "word", "n", others).select(tile.alias("tile"), "own", "word", "n")


def code_points(words: pa.Array) -> np.ndarray:
    """Words as rows of code points, padded with zeros."""
    texts = np.array(words.to_pylist(), dtype=str)
    return texts.view(np.uint32).reshape(len(texts), -1)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of `a` shares with each row of `b`."""
    agree = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int16)
    for x, y in zip(a.T, b.T):
        agree &= x[:, None] == y[None, :]
        if not agree.any():
            break
        length += agree
    return length


def near(a: np.ndarray, b: np.ndarray, length: int, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `a` and `b` that are one edit apart, where the shorter word has `length` letters.

    Pairs that share both halves are found in the group of the first half only.
    """
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    len_a, len_b = (np.count_nonzero(m, axis=1) for m in (a, b))
    # Suffixes line up once every word is moved to the right end of its row.
    back_a, back_b = (np.take_along_axis(m, (n[:, None] - 1 - np.arange(width)) % width, 1) for m, n in ((a, len_a), (b, len_b)))
    found = []
    rows = max(1, CELLS // max(1, len(b)))
    for at in range(0, len(a), rows):
        part = slice(at, at + rows)
        prefix, suffix = common(a[part], b), common(back_a[part], back_b)
        shorter = np.minimum(len_a[part, None], len_b[None, :])
        longer = np.maximum(len_a[part, None], len_b[None, :])
        hit = (shorter == length) & (prefix + suffix >= longer - 1) & (prefix < longer)
        if side == "last":
            hit &= prefix < length // 2
        x, y = np.nonzero(hit)
        found.append((x + at, y))
    return tuple(np.concatenate(side) for side in zip(*found))


PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def near_pairs(tile: str, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Places in `rows` of the words that are one edit apart, each pair once."""
    length, side, _, i, j = tile.split("/")
    words, own = code_points(rows["word"]), rows["own"].to_numpy()
    if i == j:
        x, y = near(words, words, int(length), side)
        return x[x < y], y[x < y]
    left, right = np.flatnonzero(own == int(i)), np.flatnonzero(own == int(j))
    x, y = near(words[left], words[right], int(length), side)
    return left[x], right[y]


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, both ways round, of every tile; a tile's rows follow each other, maybe over several batches."""

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        tiles = rows["tile"].chunk(0)
        ends = [*np.flatnonzero(pc.not_equal(tiles[1:], tiles[:-1]).to_numpy(zero_copy_only=False)) + 1, len(rows)]
        batch, at, x, y = rows.to_batches()[0], 0, [], []
        for end in ends:
            a, b = near_pairs(tiles[at].as_py(), batch.slice(at, end - at))
            x += [a + at, b + at]
            y += [b + at, a + at]
            at = end
        one, other = batch.take(np.concatenate(x)), batch.take(np.concatenate(y))
        yield pa.record_batch([one["word"], other["word"], other["n"]], schema=PAIRS)

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not len(rows):
            continue
        begun = pc.index(rows["tile"], rows["tile"][-1]).as_py()
        if begun:
            yield from compared(rows.slice(0, begun))
        rest = rows.slice(begun)
    if rest is not None:
        yield from compared(rest)


def near_words(counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every `word` of `counts` with each word one edit apart (`near`) and its occurrences (`near_n`)."""
    tiles = _tiles(counts, block)
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare_tiles, "word string, near string, near_n long")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """`word` and `root`, where its forms lead: each round doubles how far a word sees, up to `steps` forms."""
    roots, seen = forms.select("word", F.col("form").alias("root")), 1
    while seen < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
        seen *= 2
    return roots


def spelling_variants(words: DataFrame, which: Frequent = Frequent()) -> DataFrame:
    """Frequent words with their near words, their form, and the root that forms lead to.

    `words` has one row per occurrence, as `words_of` gives them. Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`.
    """
    counts = stored(word_counts(words, which), "word-counts")
    most = counts.agg(F.max("n")).first()[0] or 0
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    found = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= which.ratio * F.col("n")
    forms = counts.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    )
    forms = stored(forms, "spelling-forms")
    # Each form is `ratio` times as frequent as the word before it, which bounds their number.
    steps = 0
    while most >= which.times * which.ratio ** (steps + 1):
        steps += 1
    rooted = forms.join(_roots(forms.filter("form is not null"), steps), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
