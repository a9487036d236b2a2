"""Benchmark items that occur in documents.

A document's windows of an item's length are compared with the item by
SimHash fingerprints. An index over parts of the fingerprint finds every item
within a Hamming radius: fingerprints that differ in at most ``RADIUS`` bits
agree on at least one of ``RADIUS + 1`` parts. The weighted similarity of
the full shingle sets then decides. Rare shingles weigh more than those that
several items share.

A window's similarity to any item is at most the weight of its shingles that
the benchmark has at all, so only windows where that share reaches the
threshold get a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vitrina.llm.words import NOT_ALPHANUMERIC, chained, mix, pieces, words

SHINGLE = 5
# At a similarity of 0.8 about 38 bits differ, with a standard deviation under 6.
BITS, RADIUS = 256, 63
PART_BITS = BITS // (RADIUS + 1)

# Text bytes of benchmark items that are held in every task at once; a larger
# benchmark takes several passes over the documents.
BENCHMARK_BYTES = 16 * 1024 * 1024

_FILTER_BITS = 22
_WINDOWS_AT_ONCE = 1024


def _fingerprints(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each span of shingles: the weighted majority of every bit."""
    out = np.zeros((len(starts), BITS // 64), np.uint64)
    total = np.zeros(len(hashes) + 1)
    for k in range(BITS // 64):
        drawn = mix(hashes + np.uint64(k))
        for bit in range(64):
            np.cumsum(np.where((drawn >> np.uint64(bit)) & np.uint64(1), weights, -weights), out=total[1:])
            out[:, k] |= (total[ends] > total[starts]).astype(np.uint64) << np.uint64(bit)
    return out


class _Benchmark:
    """Items of one pass, with their shingle weights and the fingerprint index."""

    def __init__(self, items: list[Row]) -> None:
        w = words(pa.array([i["text"] for i in items], pa.string()), NOT_ALPHANUMERIC, fold_case=True, single_letters=True)
        usable = np.flatnonzero(w.counts >= SHINGLE)
        # A shorter item is one shingle, and found where exactly that stands.
        self.short = {n: {} for n in range(1, SHINGLE)}
        for i in np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE)).tolist():
            n = int(w.counts[i])
            own = chained(w.hashes[w.first[i]:w.first[i + 1]], n)[0]
            self.short[n].setdefault(int(own), []).append(len(usable) + i)
        runs = chained(w.hashes, SHINGLE)
        self.names = [items[i]["id"] for i in usable] + [i["id"] for i in items]
        self.lengths = w.counts[usable] - SHINGLE + 1  # in shingles
        self.sets = [np.unique(runs[a:a + n]) for a, n in zip(w.first[usable], self.lengths)]
        self.known, used = (np.unique(np.concatenate(self.sets), return_counts=True) if len(usable)
                            else (np.empty(0, np.uint64), np.empty(0)))
        self.unseen = np.log(1 + len(usable))
        self.weights = np.log(1 + len(usable) / np.maximum(used, 1))
        self.seen = np.zeros(2**_FILTER_BITS, bool)
        self.seen[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        self.marks = _fingerprints(runs, self.weigh(runs)[0], w.first[usable], w.first[usable] + self.lengths)
        parts = self.parts(self.marks, self.lengths).ravel()
        order = np.argsort(parts, kind="stable")
        self.index, self.items = parts[order], order // (RADIUS + 1)

    def weigh(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each shingle, and whether any item has it."""
        weights, known = np.full(len(hashes), self.unseen), np.zeros(len(hashes), bool)
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
            hit = self.known[at] == hashes[maybe]
            known[maybe[hit]] = True
            weights[maybe[hit]] = self.weights[at[hit]]
        return weights, known

    @staticmethod
    def parts(marks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Index keys: item length, part number and the part's bits."""
        part = np.arange(RADIUS + 1, dtype=np.uint64)
        word, place = np.divmod(part * np.uint64(PART_BITS), np.uint64(64))
        bits = (marks[:, word.astype(np.int64)] >> place) & np.uint64(2**PART_BITS - 1)
        return (np.asarray(lengths, np.uint64)[:, None] << np.uint64(16)) | (part << np.uint64(8)) | bits

    def near(self, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs of one length within the Hamming radius."""
        blocks = [self._near(marks[i:i + _WINDOWS_AT_ONCE], length) + np.array([[i], [0]])
                  for i in range(0, len(marks), _WINDOWS_AT_ONCE)]
        window, item = np.concatenate(blocks, axis=1)
        return window, item

    def _near(self, marks: np.ndarray, length: int) -> np.ndarray:
        keys = self.parts(marks, np.full(len(marks), length)).ravel()
        low, high = (np.searchsorted(self.index, keys, side) for side in ("left", "right"))
        found = high - low
        window = np.repeat(np.arange(len(keys)) // (RADIUS + 1), found)
        item = self.items[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
        close = np.bitwise_count(marks[window] ^ self.marks[item]).sum(axis=1) <= RADIUS
        return np.unique(np.stack([window[close], item[close]]), axis=1)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weight of the common shingles over the weight of all of both."""
        own = np.unique(window)
        common = self.weigh(np.intersect1d(own, self.sets[item], assume_unique=True))[0].sum()
        return common / (self.weigh(own)[0].sum() + self.weigh(self.sets[item])[0].sum() - common)


def _search(batches: Iterator[pa.RecordBatch], benchmark: _Benchmark, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = _found(piece, benchmark, least)
            if found:
                rows, items, starts, lengths, values = zip(*found.values())
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row").take(at), piece.column("id").take(at),
                     pa.array(items, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(values, pa.float64())],
                    ["row", "id", "item", "first_word", "n_words", "similarity"])


def _found(piece: pa.RecordBatch, benchmark: _Benchmark, least: float) -> dict[tuple[int, int], tuple]:
    """The best window for each text and item that reach the threshold."""
    w = words(piece.column("text"), NOT_ALPHANUMERIC, fold_case=True, single_letters=True)
    runs = chained(w.hashes, SHINGLE)
    weights, known = benchmark.weigh(runs)
    hits = np.flatnonzero(known)
    best: dict[tuple[int, int], tuple] = {}
    for n, short in benchmark.short.items():
        if short:
            own = chained(w.hashes, n)
            for at in np.flatnonzero(np.isin(own, np.array(list(short), np.uint64))).tolist():
                row = int(np.searchsorted(w.first, at, side="right")) - 1
                if at + n <= w.first[row + 1]:
                    for item in short[int(own[at])]:
                        best.setdefault((row, item), (row, benchmark.names[item], at - int(w.first[row]), n, 1.0))
    if not len(hits):
        return best
    # Positions that a window with a hit can cover.
    reach = int(benchmark.lengths.max())
    edge = np.zeros(len(runs) + 1, np.int64)
    np.add.at(edge, np.maximum(hits - reach, 0), 1)
    np.add.at(edge, np.minimum(hits + reach, len(runs)), -1)
    near = np.flatnonzero(np.cumsum(edge[:-1]))
    text = np.searchsorted(w.first, near, side="right") - 1
    left = w.first[text + 1] - near - SHINGLE + 1  # shingles up to the text's end
    near_runs, near_weights = runs[near], weights[near]
    total = np.concatenate(([0], np.cumsum(near_weights)))
    shared = np.concatenate(([0], np.cumsum(np.where(known[near], near_weights, 0))))
    for length in np.unique(benchmark.lengths).tolist():
        starts = np.flatnonzero(left[:len(near) - length + 1] >= length)
        ends = starts + length
        enough = shared[ends] - shared[starts] >= (least - 1e-9) * (total[ends] - total[starts])
        starts, ends = starts[enough], ends[enough]
        if not len(starts):
            continue
        for window, item in zip(*benchmark.near(_fingerprints(near_runs, near_weights, starts, ends), length)):
            start = starts[window]
            value = benchmark.similarity(near_runs[start:start + length], item)
            key = (int(text[start]), int(item))
            if value >= least and value > best.get(key, (0,) * 5)[4]:
                best[key] = (key[0], benchmark.names[item], int(near[start] - w.first[key[0]]), length + SHINGLE - 1, value)
    return best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", least: float = 0.8) -> DataFrame:
    """Find benchmark items inside documents.

    Words are runs of letters and digits, A-Z folded to a-z, so changed
    punctuation, case or line breaks do not hide an item. Returns one row per
    document row and item whose best window reaches the weighted similarity
    ``least``: ``id_column``, ``item_column``, ``first_word`` and ``n_words`` of
    that window, ``similarity``, and ``row``, a hash of id and text that names
    the row.

    Each letter of Chinese, Japanese and Thai is a word, since they have no spaces.
    Items of fewer than five words match where exactly their words stand in a row,
    items with a null text or without words match nothing, and items with equal
    texts each match. Documents with a null or empty text match nothing, and
    repeated rows each give their own matches. An empty table on either side
    gives an empty result. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))
    id_type = source.schema["id"].dataType.simpleString()
    result = f"row bigint, id {id_type}, item bigint, first_word bigint, n_words bigint, similarity double"
    names = {"id": id_column, "item": item_column}
    found, held, size = None, [], 0

    def searched(items: list[Row]) -> DataFrame:
        known = _Benchmark(items)
        return source.mapInArrow(lambda it: _search(it, known, least), result).withColumnsRenamed(names)

    for item in benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where(
            "text is not null").toLocalIterator():
        held.append(item)
        size += len(item["text"].encode())
        if size >= BENCHMARK_BYTES:
            found = searched(held) if found is None else found.union(searched(held))
            held, size = [], 0
    return searched(held) if found is None else found.union(searched(held)) if held else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs.

    Null and empty texts stay, repeated rows stay or go together, an empty table on
    either side leaves ``docs`` as it is.
    """
    leaked = benchmark_matches(docs, benchmark).select("row").distinct()
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["row"], "left_anti")
