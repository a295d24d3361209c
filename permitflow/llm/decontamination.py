"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the test items. A document's words
stream through it while it tracks the longest run of item words that ends at
each word. Runs of at least a window's length mark words as hit and name the
items they come from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.storage import stored
from permitflow.llm.words import ALPHANUMERIC_FOLDED, text_chunks, words_of

WINDOW = 13
# Bytes of item text in one automaton (about 100 MB of memory). More items make more automata, searched in turn.
BLOCK_BYTES = 1_000_000


class ItemAutomaton:
    """Suffix automaton over several word sequences, with the items of every window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(k, words) for k, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[str | None]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str | None]]] = defaultdict(list)
        self.shortest = min([window, *(len(words) for _, words in items)])
        for key, words in items:
            self._name(key, words)
        self.vocabulary = np.array(sorted({w for _, words in items for w in words}), np.uint64)

    def _clone(self, of: int, length: int) -> int:
        self.next.append(dict(self.next[of]))
        self.link.append(self.link[of])
        self.length.append(length)
        self.link[of] = len(self.length) - 1
        return self.link[of]

    def _extend(self, last: int, word: int) -> int:
        """Add `word` after the run that `last` stands for; returns the longer run's state."""
        if word in self.next[last]:
            there = self.next[last][word]
            if self.length[there] == self.length[last] + 1:
                return there
            new = self._clone(there, self.length[last] + 1)
            self._redirect(last, word, there, new)
            return new
        new = len(self.length)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            if self.length[there] != self.length[last] + 1:
                copy = self._clone(there, self.length[last] + 1)
                self._redirect(last, word, there, copy)
                there = copy
            self.link[new] = there
        return new

    def _redirect(self, last: int, word: int, old: int, new: int) -> None:
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = new
            last = self.link[last]

    def _window_state(self, state: int, size: int) -> int:
        """The state of the last `size` words of the run that `state` stands for."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _name(self, key: str | None, words: list[int]) -> None:
        state = 0
        for k, word in enumerate(words, 1):
            state = self.next[state][word]
            if k >= self.window:
                self.items[self._window_state(state, self.window)].add(key)
        if len(words) < self.window:
            self.short[self._window_state(state, len(words))].append((len(words), key))

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans of hit words, and the items with a window in `words`."""
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        state, matched = 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            size = 0
            if matched >= self.window:
                size = matched
                found |= self.items[self._window_state(state, self.window)]
            if self.short:
                above = state
                while above > 0:
                    for n, key in self.short.get(above, ()):
                        if n <= matched:
                            size = max(size, n)
                            found.add(key)
                    above = self.link[above]
            if size:
                spans.append((at - size, at))
        return spans, found

    def runs(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of item words long enough to hold a window; nothing else can match."""
        if not len(self.vocabulary):
            return
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[place] == words, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        begins, ends = edges[::2], edges[1::2]
        for k in np.flatnonzero(ends - begins >= self.shortest):
            yield int(begins[k]), int(ends[k])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"items": dict(self.items), "short": dict(self.short)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint spans in order."""
    out: list[list[int]] = []
    for begin, end in sorted(map(tuple, spans)):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [(a, b) for a, b in out]


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """Items in blocks of at most `block_bytes` of text (or one longer item), read one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).filter(F.col(text_col).isNotNull())
    for key, text in rows.toLocalIterator():
        n = len(text.encode())
        if block and size + n > block_bytes:
            yield block
            block, size = [], 0
        block.append((key, text))
        size += n
    yield block


def automaton_of(block: list[tuple[str | None, str]], window: int) -> ItemAutomaton:
    """The automaton of a block of items."""
    items = []
    for begin, _, chunk in text_chunks(pa.array([t for _, t in block], pa.string())):
        words = words_of(chunk, ALPHANUMERIC_FOLDED)
        items += [(block[begin + i][0], words.of(i).tolist()) for i in range(len(chunk))]
    return ItemAutomaton(items, window)


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per row of `docs`: id, `n_words`, `spans` of hit words as [first, end), and `items` found.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    as a-z. A window is `window` consecutive words of an item, or a shorter
    item as a whole. Null texts and items have no words; items without an id
    hit words but aren't listed; an id with several texts is listed once. An
    empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    columns = "id {0}, text string, n_words long, spans array<array<int>>, items array<string>".format(kind)
    state = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<array<int>>").alias("spans"), F.array().cast("array<string>").alias("items"))

    def searched(shared, keep_text: bool):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton: ItemAutomaton = shared.value
            automaton.items, automaton.short = defaultdict(set, automaton.items), defaultdict(list, automaton.short)
            for batch in batches:
                for begin, end, chunk in text_chunks(batch.column(1)):
                    words = words_of(chunk, ALPHANUMERIC_FOLDED)
                    spans = batch.column(3).slice(begin, end - begin).to_pylist()
                    items = batch.column(4).slice(begin, end - begin).to_pylist()
                    first = words.first
                    for a, b in automaton.runs(words.hashes):
                        i = int(np.searchsorted(first, a, "right")) - 1
                        while a < b:  # a stretch may go on into the next text
                            to = min(b, int(first[i + 1]))
                            if to - a >= automaton.shortest:
                                found, keys = automaton.search(words.hashes[a:to].tolist())
                                spans[i] += [(x + a - int(first[i]), y + a - int(first[i])) for x, y in joined_spans(found)]
                                items[i] += [k for k in keys if k is not None]
                            a, i = max(a, to), i + 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(begin, end - begin),
                            batch.column(1).slice(begin, end - begin) if keep_text else pa.nulls(end - begin, pa.string()),
                            pa.array(np.diff(first), pa.int64()),
                            pa.array([joined_spans(s) for s in spans], pa.list_(pa.list_(pa.int32()))),
                            pa.array([sorted(set(k)) for k in items], pa.list_(pa.string())),
                        ],
                        names=["id", "text", "n_words", "spans", "items"],
                    )

        return search

    blocks = item_blocks(benchmark, item_col, item_text_col, block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast(automaton_of(block, window))
        state = state.mapInArrow(searched(shared, following is not None), columns)
        if following is not None:
            state = stored(state, "benchmark-hits")  # so that one automaton is in memory at a time
        block = following
    return state.drop("text")


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])


def is_contaminated(n_hit: F.Column, n_words: F.Column) -> F.Column:
    """Whether at least a twentieth of the words come from test items."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` without the words of the spans, and what stands between them."""
    data = text.encode()
    _, _, chunk = next(text_chunks(pa.array([text])))
    words = words_of(chunk, ALPHANUMERIC_FOLDED)
    kept, at = [], 0
    for begin, end in spans:
        kept.append(data[at : words.starts[begin]])
        at = int(words.ends[end - 1])
    return b"".join([*kept, data[at:]]).decode()

