"""Several distinct random segmentations of a text into vocabulary pieces, and back.

Training on varied segmentations makes a model robust. All ways to split a text
form a lattice; each has a probability from its pieces' scores. Adding Gumbel
noise to the log-probabilities and taking the k greatest draws k different
segmentations without replacement. The search never lists the others: noise is
drawn top-down, so that the greatest value below any node of the lattice is
known on arrival (perturbed A*), and only the k best leaves are opened.

Pieces never reach from one run of letters or punctuation into the next, so
the lattice of a run is built once and shared by all texts that hold it.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.token_counts import RUNS, SPACE_MARK, PieceVocabulary
from permitflow.llm.words import BASE, mixed, text_chunks

SAMPLES = 2
CACHED_TRANSITIONS = 3_000_000  # about 75 MB, and as much again for the runs they belong to
CHUNK_BYTES = 1 << 18


BYTE_WEIGHT = 1e-9  # of a character outside the vocabulary
CODE_BITS = 21  # of a code point
FIXED_POINT = 2.0**32  # units of summed logarithms


@dataclass(frozen=True)
class PieceScores:
    """The vocabulary as a tree of characters, with a space for its mark; node 0 is the root.

    `steps` holds node << CODE_BITS | character, sorted, and `nodes` where each
    leads. A node that ends a piece has the piece's weight and id, others weight 0.
    """

    steps: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    bytes_at: int

    @classmethod
    def load(cls, path: str) -> PieceScores:
        """A merge vocabulary has ranks, not probabilities: by Zipf's law these fall with the rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = {p: model.piece_to_id(p.replace(" ", SPACE_MARK)) for p in PieceVocabulary.load(path).ranks}
        beginnings = sorted({p[:k] for p in ids for k in range(len(p) + 1)})
        number = {p: i for i, p in enumerate(beginnings)}
        steps = np.array([number[p[:-1]] << CODE_BITS | ord(p[-1]) for p in beginnings[1:]], np.int64)
        order = np.argsort(steps)
        weights = np.array([1 / (10 + ids[p]) if p in ids else 0.0 for p in beginnings])
        return cls(steps[order], order + 1, weights, np.array([ids.get(p, -1) for p in beginnings]), model.piece_to_id("<0x00>"))

    def pieces_in(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(first place, end, weight, id) of every piece in the text that ends by its first place's `ends`, in order of places, long pieces first.

        A character that is no piece counts as one, with the id -1 - character.
        """
        at, node, size, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            step = node << CODE_BITS | codes[at + size]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[k] == step
            at, node, size = at[known], self.nodes[k[known]], size + 1
            whole = self.weights[node] > 0
            found.append((at[whole], at[whole] + size, self.weights[node[whole]], self.ids[node[whole]]))
            if size == 1:
                odd = np.setdiff1d(np.arange(len(codes)), at[whole], assume_unique=True)
                found.append((odd, odd + 1, np.full(len(odd), BYTE_WEIGHT), -1 - codes[odd]))
            on = at + size < ends[at]
            at, node = at[on], node[on]
        at, *rest = (np.concatenate(x) for x in zip(*reversed(found)))
        order = np.argsort(at, kind="stable")
        return at[order], *(x[order] for x in rest)


@dataclass
class Lattices:
    """Lattices of runs as flat arrays of transitions.

    A transition leads from a state (a place in a run) over one piece to the
    next state, -1 at the end. A state's transitions begin at `low`, those over long
    pieces first, as these are likely; `reach` holds their cumulative probability.
    """

    scores: PieceScores
    first: dict[str, int] = field(default_factory=dict)
    low: array = field(default_factory=lambda: array("i"))
    reach: array = field(default_factory=lambda: array("d"))
    piece: array = field(default_factory=lambda: array("i"))
    follow: array = field(default_factory=lambda: array("i"))
    chance: array = field(default_factory=lambda: array("d"))
    states: int = 0

    def add(self, runs: list[str]) -> None:
        """Build the lattices of different new runs, all at once."""
        if not runs:
            return
        sizes = np.array([len(r) for r in runs])
        codes = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(sizes)
        run_end = np.repeat(ends, sizes)
        at, end, weight, piece = self.scores.pieces_in(codes, run_end)
        share = _shares(at, end, weight, run_end, np.repeat(np.arange(len(runs)), sizes))
        count = np.bincount(at, minlength=len(codes))
        low = np.cumsum(count) - count
        reach = share.copy()
        for k in range(1, int(count.max())):
            later = low[count > k] + k
            reach[later] += reach[later - 1]
        reach[low + count - 1] = 1.0
        follow = np.where(end < np.repeat(run_end, count), end + self.states, -1)
        self.low.frombytes((low + len(self.reach)).astype(np.int32).tobytes())
        self.reach.frombytes(reach.tobytes())
        self.chance.frombytes(share.tobytes())
        self.piece.frombytes(piece.astype(np.int32).tobytes())
        self.follow.frombytes(follow.astype(np.int32).tobytes())
        self.first.update(zip(runs, (ends - sizes + self.states).tolist()))
        self.states += len(codes)

    def clear(self) -> None:
        self.first, self.states = {}, 0
        self.low, self.piece, self.follow = array("i"), array("i"), array("i")
        self.reach, self.chance = array("d"), array("d")


def _shares(at: np.ndarray, end: np.ndarray, weight: np.ndarray, run_end: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Probability of each transition among those of its place, by the total weight of all ways on to its run's end.

    Places equally far from their run's end are computed together, from the
    ends on. Totals are kept as fraction and exponent, so long runs don't underflow.
    """
    left = run_end - np.arange(len(run_end))
    far = left[at]
    order = np.argsort(far.astype(np.uint16) if far.max() < 1 << 16 else far, kind="stable")  # small numbers sort in linear time
    at, weight = at[order], weight[order]
    to = end[order] + run[at]  # each run has one place more, its end
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    places, counts = at[begins], np.diff(begins, append=len(at))
    levels = np.cumsum(np.bincount(left[places]))
    fraction, exponent = np.ones(len(run_end) + int(run[-1]) + 1), np.zeros(len(run_end) + int(run[-1]) + 1, np.int64)
    share, edges = np.empty(len(at)), np.append(begins, len(at))
    for i, j in zip(levels[:-1].tolist(), levels[1:].tolist()):
        a, b = edges[i], edges[j]
        own, count, ways = places[i:j] + run[places[i:j]], counts[i:j], to[a:b]
        base = exponent[own + 1]
        part = np.ldexp(weight[a:b] * fraction[ways], exponent[ways] - np.repeat(base, count))
        total = np.add.reduceat(part, begins[i:j] - a)
        share[a:b] = part / np.repeat(total, count)
        fraction[own], more = np.frexp(total)
        exponent[own] = base + more
    out = np.empty(len(at))
    out[order] = share
    return out


def uniform(seed: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seed and the counter alone."""
    x = mixed(seed + np.asarray(counter, np.uint64) * np.uint64(BASE))
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def runs_of(text: str) -> list[str]:
    """The runs that a text's lattice falls into, line breaks on their own; a text that isn't empty starts with a space."""
    return RUNS.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


@dataclass
class Search:
    """The open nodes of one text's lattice, by greatest perturbed value, and the segmentations found."""

    seed: np.ndarray
    end: int  # of the text's runs
    limit: float  # value of the segmentation in hand, which all that is still open lies under
    nodes: list[tuple[float, int, int, tuple[int, ...]]] = field(default_factory=list)  # -value, segmentation, step, transitions used up
    found: list[tuple[np.ndarray, np.ndarray, float]] = field(default_factory=list)
    begin: int = 0
    used: tuple[int, ...] = ()
    head: tuple[np.ndarray, np.ndarray] | None = None


class Sampler:
    """Draws segmentations for a chunk of texts at a time."""

    def __init__(self, scores: PieceScores, samples: int):
        self.lattices, self.samples = Lattices(scores), samples
        self.low = self.reach = self.piece = self.follow = self.chance = None

    def segment(self, texts: list[str], keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """Per text up to `samples` segmentations: piece ids, log-probability, log of the chance to be drawn."""
        lattices = self.lattices
        self.low = self.reach = self.piece = self.follow = self.chance = None  # arrays can't grow while NumPy looks at them
        if len(lattices.reach) > CACHED_TRANSITIONS:
            lattices.clear()
        found = [runs_of(text) for text in texts]
        sizes = [len(runs) for runs in found]
        lattices.add(list({r for runs in found for r in runs}.difference(lattices.first)))
        starts = [lattices.first[r] for runs in found for r in runs]
        self.reach, self.chance, self.low = np.frombuffer(lattices.reach), np.frombuffer(lattices.chance), np.frombuffer(lattices.low, np.int32)
        self.piece, self.follow = np.frombuffer(lattices.piece, np.int32), np.frombuffer(lattices.follow, np.int32)
        state = np.array(starts, np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(len(state)) - np.repeat(bounds[:-1], sizes)
        seed = mixed(keys.view(np.uint64) ^ np.uint64(BASE))
        run_seed = mixed(np.repeat(seed, sizes) + place.astype(np.uint64))
        limits = -np.log(-np.log(uniform(seed, 1)))
        searches = [Search(seed[i : i + 1], int(bounds[i + 1]), float(limits[i])) for i in range(len(texts))]
        going, runs, taken = searches, *self._walk(np.arange(len(state)), state, run_seed, 0)
        for draw in range(self.samples):
            cuts = np.searchsorted(runs, [s.end for s in going])
            paths = [(runs[a:b], taken[a:b]) for a, b in zip([0, *cuts[:-1]], cuts)]
            paths = [tuple(np.concatenate(x) for x in zip(s.head, path)) if s.head else path for s, path in zip(going, paths)]
            self._open(going, paths, draw)
            later = [(s, *self._next(s, state, draw)) for s in going if s.nodes] if draw < self.samples - 1 else []
            going = [x[0] for x in later]
            if not going:
                break
            which = np.concatenate([x[1] for x in later])
            runs, taken = self._walk(which, np.concatenate([x[2] for x in later]), run_seed, draw + 1)
        return [self._described(s) for s in searches]

    def _walk(self, which: np.ndarray, state: np.ndarray, run_seed: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
        """From each state to the end of its run: (run, transition) in text order."""
        runs, taken, seed, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], run_seed[which], draw << 32
        while len(which):
            drawn, level = self.low[state], uniform(seed, step)
            short = np.flatnonzero(self.reach[drawn] < level)
            while len(short):
                drawn[short] += 1
                short = short[self.reach[drawn[short]] < level[short]]
            runs.append(which)
            taken.append(drawn)
            state = self.follow[drawn]
            on = np.flatnonzero(state >= 0)
            which, state, seed = which[on], state[on], seed[on]
            step += 1
        runs, taken = np.concatenate(runs), np.concatenate(taken)
        order = np.argsort(runs, kind="stable")
        return runs[order], taken[order]

    def _open(self, searches: list[Search], paths: list[tuple[np.ndarray, np.ndarray]], draw: int) -> None:
        """Note each search's new segmentation, and the best nodes that leave it where it was drawn anew.

        Logarithms are added up as whole numbers, so that a text's sums don't depend on the texts before it.
        """
        sizes = np.array([len(taken) for _, taken in paths])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        chance = self.chance[np.concatenate([taken for _, taken in paths])]
        logs = np.rint(np.log(chance) * FIXED_POINT).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(logs)])
        for search, path, log in zip(searches, paths, ((total[ends] - total[starts]) / FIXED_POINT).tolist()):
            search.found.append((*path, log))

        rest = 1.0 - chance
        begin = np.array([s.begin for s in searches])
        for i, search in enumerate(searches):
            if search.used:
                rest[starts[i] + begin[i]] -= self.chance[list(search.used)].sum()
        owner = np.repeat(np.arange(len(searches)), sizes)
        step = np.arange(len(chance)) - starts[owner]
        free = np.flatnonzero((rest > 1e-12) & (step >= begin[owner]))
        if not len(free):
            return
        owner, step = owner[free], step[free]
        mass = (total[free] - total[starts][owner]) / FIXED_POINT + np.log(rest[free])
        seeds = mixed(np.concatenate([s.seed for s in searches]) + np.uint64(draw + 2))
        limits = np.array([s.limit for s in searches])
        # Gumbel values, given that they are under the limits.
        values = mass - np.log(np.exp(np.minimum(mass - limits[owner], 50.0)) - np.log(uniform(seeds[owner], step - begin[owner])))
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        counts = np.diff(first, append=len(owner))
        for _ in range(self.samples - draw):
            best = np.flatnonzero(values == np.repeat(np.maximum.reduceat(values, first), counts))
            best = best[(np.diff(owner[best], prepend=-1) > 0) & (values[best] > -np.inf)]
            for i, at, value in zip(owner[best].tolist(), step[best].tolist(), values[best].tolist()):
                search, piece = searches[i], int(paths[i][1][at])
                used = (*search.used, piece) if at == search.begin else (piece,)
                heapq.heappush(search.nodes, (-value, draw, at, used))
            values[best] = -np.inf

    def _next(self, search: Search, state: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
        """Take the best open node and one of its unused transitions; returns the runs and states left to walk."""
        value, parent, begin, used = heapq.heappop(search.nodes)
        runs, taken, _ = search.found[parent]
        low, high = min(used), max(used) + 1
        while low and self.reach[low - 1] < 1:  # to the first and last transition of the state that all of them leave
            low -= 1
        while self.reach[high - 1] < 1:
            high += 1
        chances = self.chance[low:high].copy()
        chances[np.array(used) - low] = 0
        reached = np.cumsum(chances)
        chosen = int(low + np.searchsorted(reached, reached[-1] * uniform(search.seed, (draw + 2) << 32)[0], "left"))
        search.limit, search.begin, search.used = -value, begin, used
        run = int(runs[begin])
        search.head = np.append(runs[:begin], run), np.append(taken[:begin], chosen)
        rest, states = np.arange(run + 1, search.end), state[run + 1 : search.end]
        if self.follow[chosen] >= 0:
            rest, states = np.append(run, rest), np.append(self.follow[chosen], states)
        return rest, states

    def _described(self, search: Search) -> list[tuple[np.ndarray, float, float]]:
        least = -search.nodes[0][0] if search.nodes else -math.inf
        out = []
        for _, taken, log in search.found:
            rate = log - least
            drawn = 0.0 if rate > 4 else rate if rate < -30 else math.log(-math.expm1(-math.exp(rate)))
            out.append((self._ids(self.piece[taken]), log, drawn))
        return out

    def _ids(self, pieces: np.ndarray) -> np.ndarray:
        """Characters outside the vocabulary as their bytes' ids."""
        odd = np.flatnonzero(pieces < 0)
        if not len(odd):
            return pieces
        start = self.lattices.scores.bytes_at
        data = [chr(-1 - int(pieces[i])).encode() for i in odd]
        wide = np.repeat(pieces, np.bincount(odd, [len(d) - 1 for d in data], len(pieces)).astype(int) + 1)
        wide[wide < 0] = np.frombuffer(b"".join(data), np.uint8).astype(np.int32) + start
        return wide


@lru_cache(1)
def _sampler(scores: Broadcast, samples: int) -> Sampler:
    """One per Python worker, so that its next tasks find the lattices of earlier ones."""
    return Sampler(scores.value, samples)


def piece_bytes(model_path: str) -> list[bytes]:
    """What each piece id stands for, with spaces for their mark; ids of single bytes stand for these."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    table = [model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(model.get_piece_size())]
    first = model.piece_to_id("<0x00>")
    table[first : first + 256] = [bytes([i]) for i in range(256)]
    return table


def decoded_text(pieces: list[int], table: list[bytes]) -> str:
    """The text of a sequence of piece ids, by the table of `piece_bytes`."""
    return b"".join(map(table.__getitem__, pieces)).decode(errors="replace").removeprefix(" ")


def sampled_pieces(docs: DataFrame, model_path: str, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str | None = "text", seed_col: str | None = None) -> DataFrame:
    """Per input row: id and `segmentations`, up to `samples` different ones in the order drawn.

    Each has `pieces` (ids), `log_chance` (of the segmentation), `log_drawn`
    (of being among those drawn) and `restored`: whether decoding the pieces gives back
    the text, which fails only for texts that hold the vocabulary's own mark for spaces. The id, or `seed_col`, seeds the draws: equal
    ids and texts give equal segmentations on every run. A text with fewer segmentations has
    them all; an empty or null text has one, without pieces. If `text_col` is None, the id is a whole
    row, and its own field `text` is segmented, so that the text travels once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(seed_col or id_col).alias("key"), *([F.col(text_col).alias("text")] if text_col else []))
    shared = docs.sparkSession.sparkContext.broadcast(PieceScores.load(model_path))
    meanings = docs.sparkSession.sparkContext.broadcast(piece_bytes(model_path))
    kind = pa.list_(pa.struct([("pieces", pa.list_(pa.int32())), ("log_chance", pa.float64()), ("log_drawn", pa.float64()), ("restored", pa.bool_())]))

    def lists(values: pa.Array, sizes: list[int]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(shared, samples)
        for batch in batches:
            column = batch.column(2) if text_col else batch.column(0).field("text")
            for begin, end, _ in text_chunks(column, CHUNK_BYTES):
                texts = [t or "" for t in column.slice(begin, end - begin).to_pylist()]
                found = sampler.segment(texts, batch.column(1).slice(begin, end - begin).to_numpy())
                each = [s for own in found for s in own]
                pieces = lists(pa.array(np.concatenate([*(s[0] for s in each), np.zeros(0, np.int32)]).astype(np.int32)), [len(s[0]) for s in each])
                restored = [decoded_text(s[0].tolist(), meanings.value) == text for text, own in zip(texts, found) for s in own]
                structs = pa.StructArray.from_arrays([pieces, pa.array([s[1] for s in each], pa.float64()), pa.array([s[2] for s in each], pa.float64()), pa.array(restored, pa.bool_())], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), lists(structs, [len(s) for s in found])], names=["id", "segmentations"])

    id_kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sampled, f"id {id_kind}, segmentations array<struct<pieces:array<int>,log_chance:double,log_drawn:double,restored:boolean>>")


def decoded_pieces(rows: DataFrame, model_path: str, id_col: str = "id", pieces_col: str = "pieces") -> DataFrame:
    """Per input row: id and `text` of an array of piece ids; null gives an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(piece_bytes(model_path))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [decoded_text(p.as_py() or [], shared.value) for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.string())], names=["id", "text"])

    chosen = rows.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
    return chosen.mapInArrow(texts, f"id {chosen.schema['id'].dataType.simpleString()}, text string")
