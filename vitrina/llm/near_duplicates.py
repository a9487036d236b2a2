"""Near-duplicate documents by SetSketch registers.

Two documents are near duplicates if the Jaccard similarity of their sets of
distinct word shingles reaches a threshold. The steps:

1. Every document gets a SetSketch: register i is the smallest of exponential
   values drawn for the shingles, truncated on a logarithmic scale. Registers
   of a union are the larger registers of its parts (``merged``), and two
   registers agree with a probability close to the Jaccard similarity.
2. Documents with equal sets are one node from here on, so groups of copies
   cost no more than one document.
3. Bands of registers form buckets. Inside a bucket the similarity is
   estimated from the registers by joint likelihood, and nodes whose estimate
   comes within four standard errors of the threshold form candidate groups.
4. Inside each candidate group links are confirmed on the full shingle sets.
5. Connected components of the confirmed links are the result.

With 32 bands of 5 registers a pair at a similarity of 0.8 misses every
bucket with a probability of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import components
from vitrina.llm.groups import by_task, each_group, in_pair_blocks, linked_to
from vitrina.llm.storage import stored
from vitrina.llm.words import mix, pieces, shingles, words

BANDS, BAND_WIDTH = 32, 5
REGISTERS = BANDS * BAND_WIDTH
BASE, RATE = 1.001, 20.0  # spacing of the register scale; rate of the exponential values

# Nodes, and shingles in sets, that one block of a group may hold.
BLOCK_NODES = 2048
BLOCK_SHINGLES = 4_000_000

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def set_sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers of consecutive non-empty sets; set t begins at ``first[t]``."""
    seeds = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((REGISTERS, len(first)), np.uint32)
    for i in range(REGISTERS):
        lowest[i] = np.minimum.reduceat(seeds * _FACTORS[i] + _SHIFTS[i], first)
    value = -np.log1p(-(lowest.T + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set to others, by joint likelihood.

    The likelihood of the numbers of larger, smaller and equal registers, given
    the known set sizes, is greatest at a root of a quadratic equation.
    """
    larger = (others < one).sum(axis=1)
    equal = (others == one).sum(axis=1)
    smaller = others.shape[1] - larger - equal
    u = size / (size + sizes)
    v = 1 - u
    m = others.shape[1]
    linear = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    root = np.sqrt(np.maximum(linear**2 - 4 * (u * v) ** 2 * m * equal, 0))
    return (linear - root) / (2 * u * v * m)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            for start in range(0, piece.num_rows, 2**16):
                yield _sketched(piece.slice(start, 2**16), size)


def _sketched(piece: pa.RecordBatch, size: int) -> pa.RecordBatch:
    hashes, first = shingles(words(piece.column("text"), fold_case=True), size)
    per_text = np.diff(first)
    filled = np.flatnonzero(per_text)
    count = np.zeros(piece.num_rows, np.int64)
    node = np.zeros(piece.num_rows, np.int64)
    registers: list[bytes | None] = [None] * piece.num_rows
    if len(filled):
        # The text's number and 48 bits of the shingle: sorting finds repeats.
        text = np.repeat(np.arange(piece.num_rows, dtype=np.uint64), per_text)
        keys = np.unique((text << np.uint64(48)) | (hashes >> np.uint64(16)))
        begin = np.searchsorted(keys, filled.astype(np.uint64) << np.uint64(48))
        count[filled] = np.diff(np.append(begin, len(keys)))
        total = np.add.reduceat(mix(keys & np.uint64(2**48 - 1)), begin)
        node[filled] = mix(total + count[filled].astype(np.uint64)).view(np.int64)
        for row, values in zip(filled.tolist(), set_sketch(hashes, first[filled])):
            registers[row] = values.tobytes()
    return pa.RecordBatch.from_arrays(
        [piece.column("row"), piece.column("id"), pa.array(count), pa.array(node, mask=count == 0),
         pa.array(registers, pa.binary())],
        ["row", "id", "n_shingles", "node", "registers"])


def _registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = _registers(batch.column("registers")).astype(np.uint64)
            keys = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_WIDTH):
                keys = mix(keys + values[:, k::BAND_WIDTH])
            nodes = np.repeat(batch.column("node").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)],
                                             ["bucket", "node"])


def _star(nodes: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    own = np.flatnonzero(first != np.arange(len(first)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[first[own]])], ["a", "b"])


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for group in each_group(batches, "task"):
        nodes, sizes = group["node"].to_numpy(), group["n_shingles"].to_numpy()
        values = _registers(group["registers"])
        yield _star(nodes, linked_to(len(nodes), lambda x, rest: estimated_similarity(
            values[x], sizes[x], values[rest], sizes[rest]) >= least))


class _Sets:
    """Shingle sets of a group, to count what one shares with the others."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray) -> None:
        sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        self.sizes = np.array([len(s) for s in sets])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(ids, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(ids) + 1, np.int64)
        self.held = np.empty(0, np.int64)

    def shared(self, x: int, rest: np.ndarray) -> np.ndarray:
        """Shingles that set x has in common with each set of ``rest``."""
        if not len(self.held) or len(self.held) > 2 * len(rest):  # forget sets reached meanwhile
            self.held = rest
            self.ids = np.concatenate([self.sets[i] for i in rest])
            self.first = np.concatenate(([0], np.cumsum(self.sizes[rest])[:-1]))
        self.marked[self.sets[x]] = 1
        counts = np.add.reduceat(self.marked[self.ids], self.first)
        self.marked[self.sets[x]] = 0
        return counts[np.searchsorted(self.held, rest)]


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for group in each_group(batches, "task"):
        if group.num_rows < 2:
            continue
        text = group["text"].combine_chunks()
        sets = _Sets(*shingles(words(text, fold_case=True), size))

        def links(x: int, rest: np.ndarray) -> np.ndarray:
            shared = sets.shared(x, rest)
            return 100 * shared >= percent * (sets.sizes[x] + sets.sizes[rest] - shared)

        yield _star(group["node"].to_numpy(), linked_to(group.num_rows, links))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are what white space separates, A-Z folded to a-z. A text with fewer
    words than ``shingle`` has its whole word sequence as one shingle. Returns
    one row per input row: ``id_column``, ``n_shingles`` (distinct),
    ``component_id``, the smallest id that links lead to, itself included;
    ``row``, a hash of id and text that names the row, and ``first_row``, that of
    the row with ``component_id``.

    A null, empty or blank text has no shingles and links to nothing. Repeated
    rows, and different texts under one id, are linked as their sets demand. A
    row with a null id takes the smallest id of its group, or null if the
    group has none. An empty table gives an empty result. Other columns, of any
    name, are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = stored(source.mapInArrow(
        lambda it: _sketch(it, shingle),
        f"row bigint, id {id_type}, n_shingles bigint, node bigint, registers binary"), "sketches")

    # The smallest id stands for a group, a row without id only where none has one.
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    nodes = stored(sketches.where("node is not null").groupBy("node").agg(
        F.min(first).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")).withColumn("row", F.col("first.row")), "nodes")

    in_bands = nodes.select("node", "registers").mapInArrow(_bands, "bucket bigint, node bigint")
    # Most buckets of a small group hold the same nodes: one of them is enough.
    buckets = (
        in_bands.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("which"))
        .where("members > 1").groupBy("members", "which").agg(F.min("bucket").alias("bucket"))
    )
    met = (
        in_bands.join(buckets.select("bucket", "members"), "bucket")
        .join(nodes.select("node", "n_shingles", "registers"), "node")
    )
    error = (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    likely = by_task(in_pair_blocks(met, "bucket", "node", F.ceil(F.col("members") / BLOCK_NODES))).mapInArrow(
        lambda it: _likely(it, percent / 100 - 4 * error), "a bigint, b bigint")
    candidates = stored(components(likely), "candidates")

    sizes = (
        candidates.join(nodes.select("node", "row", "n_shingles"), "node")
        .groupBy("component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    )
    wanted = candidates.join(nodes.select("node", "row"), "node").join(sizes, "component")
    texts = source.select("row", "text").join(wanted, "row").dropDuplicates(["node"])
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_NODES), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    confirmed = by_task(in_pair_blocks(texts, "component", "node", blocks).select("task", "node", "text")).mapInArrow(
        lambda it: _confirmed(it, shingle, percent), "a bigint, b bigint")

    grouped = nodes.select("node", "first").join(components(confirmed), "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    named = grouped.groupBy("component").agg(F.min("first").alias("first"))
    labels = grouped.select("node", "component").join(named, "component").select("node", "first")
    own = F.col("node").isNull()
    return sketches.select("row", "id", "n_shingles", "node").join(labels, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(own, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        "row", F.when(own, F.col("row")).otherwise(F.col("first.row")).alias("first_row"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The row with the smallest id stays; a row without id only if its group has
    no other. Of fully repeated rows one stays, of those without words too.
    """
    first = near_duplicates(docs).where("row = first_row").select("row")
    row = "_row"
    while row in docs.columns:
        row += "_"
    named = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return named.join(first, named[row] == first["row"], "left_semi").dropDuplicates([row]).drop(row)
