"""Hard negatives for contrastive training.

A hard negative of an anchor and a positive has another label, yet scores
nearly as high as the positive. For every positive a window of scores says how
near: high enough to be hard, low enough to be no hidden positive.

Vectors are put in order along a Hilbert curve through their dimensions of
greatest variance, so that near vectors stand near each other, and are stored
in Parquet blocks with the least and greatest value of each dimension. From
these zone maps interval arithmetic bounds every score that a block can give to
an anchor. Only blocks that can reach an anchor's positives, or its windows of
scores, are read for it. The scores themselves are exact inner products of
whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored

BLOCK_ROWS = 2048
GROUP_ANCHORS = 4096  # anchors that are compared with a block at once, about

PARTS = 16  # tasks that share the blocks for one group

CURVE_DIMENSIONS, CURVE_BITS = 8, 7
CURVE_SPREAD = 3.0  # standard deviations on either side of the mean that the curve resolves

_BLOCK = ("block bigint, curve bigint, low array<bigint>, high array<bigint>, ids binary, labels binary, vectors binary, "
          "anchors binary, floors binary")
_NONE = np.iinfo(np.int64).min  # no score


class Vectors(NamedTuple):
    """Rows of one block: ids, label hashes and vectors of whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of grid cells along a Hilbert curve.

    Undoes the curve's reflections and swaps of axes from the coarsest bit to the finest
    one, then reads the bits of all axes as one Gray code.
    """
    x = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint64(2**bit - 1)
        for axis in range(len(x)):
            upper = (x[axis] >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(upper, finer, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64(2**bit - 1), np.uint64(0))
    x ^= turned
    key = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> np.uint64(bit)) & np.uint64(1))
    return key.astype(np.int64)


def scores(anchors: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by floating point where that is exact."""
    largest = np.sqrt((anchors.astype(float)**2).sum(axis=1).max() * (values.astype(float)**2).sum(axis=1).max())
    for kind, limit in ((np.float32, 2.0**23), (np.float64, 2.0**52)):
        if largest < limit:
            return (anchors.astype(kind) @ values.astype(kind).T).astype(np.int64)
    return anchors @ values.T


def most_possible(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The greatest score that each anchor can have with vectors between ``low`` and ``high``.

    Rounded up a little, since the sum is in floating point.
    """
    a = anchors.astype(float)
    each = np.maximum(a * low, a * high)
    return each.sum(axis=1) + 1e-9 * np.abs(each).sum(axis=1) + 1e-6


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums by dimension, and of squares, for the rows of a task."""
    n, total = 0, np.zeros((2, 0))
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("vector")).astype(float)
            n, total = n + len(x), np.stack([x.sum(axis=0), (x**2).sum(axis=0)]) + (total if n else 0)
    at = np.arange(total.shape[1])
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.full(len(at), n)), *map(pa.array, total)],
                                     ["dimension", "n", "total", "squares"])


def _on_curve(batches: Iterator[pa.RecordBatch], axes: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("vector"))[:, axes]
            cells = np.clip(np.floor(((x - mean) / spread + 1) * 2**(CURVE_BITS - 1)), 0, 2**CURVE_BITS - 1)
            yield batch.append_column("curve", pa.array(hilbert_keys(cells, CURVE_BITS)))


def _blocks(batches: Iterator[pa.RecordBatch], positives: int) -> Iterator[pa.RecordBatch]:
    """Rows in order of the curve as blocks.

    An anchor's positives inside its own block show how high its last positive
    must score at least: its floor.
    """
    number, waiting, rows = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, BLOCK_ROWS - rows)
            waiting.append(taken)
            rows, batch = rows + taken.num_rows, batch.slice(taken.num_rows)
            if rows == BLOCK_ROWS:
                yield _block(pa.Table.from_batches(waiting), number, positives)
                number, waiting, rows = number + 1, [], 0
    if rows:
        yield _block(pa.Table.from_batches(waiting), number, positives)


def _block(table: pa.Table, number: int, positives: int) -> pa.RecordBatch:
    table = table.combine_chunks().sort_by("id")  # ties of scores then go by place
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    values = _matrix(table["vector"].combine_chunks())
    anchors = np.flatnonzero(table["is_anchor"].to_numpy())
    floors = np.full(len(anchors), _NONE)
    if len(ids) > positives and len(anchors):
        own = scores(values[anchors], values)
        own[labels[anchors, None] != labels] = _NONE
        own[np.arange(len(anchors)), anchors] = _NONE
        floors = np.partition(own, -positives, axis=1)[:, -positives]
    binary = [pa.array([a.astype(np.int64).tobytes()], pa.binary()) for a in (ids, labels, values, anchors, floors)]
    lists = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([table["curve"][0].as_py()]), pa.array([values.min(axis=0).tolist()], lists),
         pa.array([values.max(axis=0).tolist()], lists), *binary],
        ["block", "curve", "low", "high", "ids", "labels", "vectors", "anchors", "floors"])


def _unpacked(row: dict) -> Vectors:
    ids, labels, values = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "vectors"))
    return Vectors(ids, labels, values.reshape(len(ids), -1))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each block, with the box around them and their lowest floor."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            at, own = np.frombuffer(row["anchors"], np.int64), _unpacked(row)
            if len(at):
                values, floors = own.values[at], np.frombuffer(row["floors"], np.int64)
                out.append((row["group"], own.ids[at].tobytes(), own.labels[at].tobytes(), values.tobytes(), floors.tobytes(),
                            values.min(axis=0).tolist(), values.max(axis=0).tolist(), int(floors.min())))
        columns = list(zip(*out)) or [()] * 8
        kinds = [pa.int32(), *[pa.binary()] * 4, *[pa.list_(pa.int64())] * 2, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["group", "a_ids", "a_labels", "a_vectors", "a_floors", "a_low", "a_high", "least"])


def _joined(row: dict, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(row[name]), np.int64)


def _by_anchor(row: dict, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the positives of each anchor in ``ids``, missing ones without a score."""
    anchors, positives, values = (np.array(row[c], np.int64) for c in ("p_anchors", "p_ids", "p_scores"))
    order = np.argsort(ids)
    at = order[np.searchsorted(ids[order], anchors)]
    rank = np.arange(len(at)) - np.searchsorted(anchors, anchors)
    found, value = np.zeros((len(ids), most), np.int64), np.full((len(ids), most), _NONE)
    found[at, rank], value[at, rank] = positives, values
    return found, value


def _compared(batches: Iterator[pa.RecordBatch],
              floors_of: Callable[[dict, np.ndarray], np.ndarray]) -> Iterator[tuple[Vectors, np.ndarray, Vectors, np.ndarray, dict]]:
    """Each block with the anchors of one group that can score their floor in it."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            block, ids = _unpacked(row), _joined(row, "a_ids")
            group = Vectors(ids, _joined(row, "a_labels"), _joined(row, "a_vectors").reshape(len(ids), -1))
            floors = floors_of(row, ids)
            near = np.flatnonzero(most_possible(group.values, np.array(row["low"]), np.array(row["high"])) >= floors)
            for part in np.split(near, range(512, len(near), 512)):
                if len(part):
                    yield group, part, block, floors[part], row


def _first(anchor: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` places of each run of equal anchors."""
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.empty(0, np.int64)
    rank = np.arange(len(anchor)) - np.repeat(start, np.diff(np.append(start, len(anchor))))
    return np.flatnonzero(rank < most)


def _ranked(found: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and places of the wanted scores, highest first, ties by place."""
    anchor, place = np.nonzero(wanted)
    order = np.lexsort((place, -found[anchor, place], anchor))
    return anchor[order], place[order]


def _positives(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The best vectors with the anchor's label in each block."""
    for group, part, block, floors, row in _compared(batches, lambda row, ids: _joined(row, "a_floors")):
        found = scores(group.values[part], block.values)
        same = (group.labels[part, None] == block.labels) & (group.ids[part, None] != block.ids)
        anchor, place = _ranked(found, same & (found >= floors[:, None]))
        best = _first(anchor, most)
        anchor, place = anchor[best], place[best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(anchor), row["group"], np.int32)), pa.array(group.ids[part[anchor]]),
             pa.array(block.ids[place]), pa.array(found[anchor, place])], ["group", "anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], positives: int, most: int, lowest: int,
               highest: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of other labels in each block, for every positive's window of scores."""
    def floors(row: dict, ids: np.ndarray) -> np.ndarray:
        score = _by_anchor(row, ids, positives)[1]
        return np.where(score == _NONE, np.iinfo(np.int64).max, -(-lowest * score // 100)).min(axis=1)

    for group, part, block, least, row in _compared(batches, floors):
        found = scores(group.values[part], block.values)
        anchor, place = _ranked(found, (group.labels[part, None] != block.labels) & (found >= least[:, None]))
        value = found[anchor, place]
        for positive, score in zip(*(a[part].T for a in _by_anchor(row, group.ids, positives))):
            limit = score[anchor]
            inside = np.flatnonzero((limit != _NONE) & (100 * value >= lowest * limit) & (100 * value <= highest * limit))
            best = inside[_first(anchor[inside], most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (group.ids[part[anchor[best]]], positive[anchor[best]], block.ids[place[best]],
                                       score[anchor[best]], value[best])],
                ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _most_between(a_low: str, a_high: str, low: str, high: str) -> Column:
    """The greatest inner product of vectors from two boxes."""
    corners = F.zip_with(F.arrays_zip(a_low, a_high), F.arrays_zip(low, high), lambda a, b: F.greatest(
        *(a[x].cast("double") * b[y] for x in (a_low, a_high) for y in (low, high))))
    return F.aggregate(corners, F.lit(0.0), lambda total, x: total + x)


def _with_blocks(groups: DataFrame, blocks: DataFrame, count: int) -> DataFrame:
    """Each group of anchors beside every block that can reach its least score."""
    dealt = blocks.select("block", "low", "high", "ids", "labels", "vectors",
                          F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("group"),
                          F.pmod(F.xxhash64("block"), F.lit(PARTS)).alias("part"))
    spread = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    possible = _most_between("a_low", "a_high", "low", "high")
    return dealt.join(spread, ["group", "part"]).where(possible + F.abs(possible) * 1e-9 + 1e-6 >= F.col("least"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   scale: int = 256) -> DataFrame:
    """Mine hard negatives for every anchor and each of its positives.

    Components become ``floor(scale * x)``, and a score is the inner product of
    these whole numbers; ties go to the smaller id. An anchor's positives are
    its ``positives`` best other vectors of the same label. For each, the
    ``negatives`` best vectors of other labels are returned whose score lies
    between ``lowest`` and ``highest`` percent of the positive's.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. An anchor without positives or
    negatives has no rows.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Shorter vectors are filled with zeros. Of rows that share an
    id the one with the smallest label and vector counts. Other columns are
    ignored, an empty table gives an empty result. Scores must fit 56 bits.
    """
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))).alias("finite"),
        F.col(label_column).isNotNull().alias("labelled")).where("finite and labelled and id is not null")
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if width:
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
        usable = usable.withColumn("vector", filled)
    sums = usable.mapInArrow(_sums, "dimension bigint, n bigint, total double, squares double").groupBy("dimension").agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "squares"))).toPandas().sort_values("dimension")
    mean = (sums["total"] / sums["n"]).to_numpy()
    spread = np.sqrt(np.maximum((sums["squares"] / sums["n"]).to_numpy() - mean**2, 1e-12))
    axes = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]
    mean, spread = mean[axes], CURVE_SPREAD * spread[axes]

    rows = "id bigint, label bigint, vector array<bigint>, is_anchor boolean"
    placed = usable.select("id", "label", "vector", "is_anchor").mapInArrow(
        lambda it: _on_curve(it, axes, mean, spread), rows + ", curve bigint")
    blocks = stored(placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").mapInArrow(
        lambda it: _blocks(it, positives), _BLOCK), "blocks")

    # Neighbouring anchors go together, because they can use the same blocks.
    anchors = usable.where("is_anchor").count()
    count = max(1, -(-anchors // GROUP_ANCHORS))
    cuts = blocks.agg(F.percentile_approx("curve", [i / count for i in range(1, count)])).first()[0] if count > 1 else []
    group = F.size(F.filter(F.array(*map(F.lit, cuts or [])), lambda cut: cut < F.col("curve"))) if cuts else F.lit(0)
    box = "aggregate(slice({0}, 2, size({0})), {0}[0], (a, b) -> zip_with(a, b, (x, y) -> {1}(x, y)))"
    sides = ("a_ids", "a_labels", "a_vectors", "a_floors", "a_low", "a_high")
    groups = stored(
        blocks.select("ids", "labels", "vectors", "anchors", "floors", group.alias("group")).mapInArrow(
            _anchors, "group int, a_ids binary, a_labels binary, a_vectors binary, a_floors binary, a_low array<bigint>, "
                      "a_high array<bigint>, least bigint")
        .groupBy("group").agg(F.collect_list(F.struct(*sides)).alias("of"), F.min("least").alias("least"))
        .select("group", "least", *(F.col(f"of.{c}").alias(c) for c in sides))
        .withColumns({"a_low": F.expr(box.format("a_low", "least")), "a_high": F.expr(box.format("a_high", "greatest"))}), "anchors")

    found = _with_blocks(groups, blocks, count).mapInArrow(
        lambda it: _positives(it, positives), "group int, anchor_id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    score = F.col("positive_score")
    windows = pairs.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score"))).alias("p"),
        F.min(F.ceil(score * lowest / 100) - 1).alias("reached"))
    windows = windows.select(F.col("group"), F.col("reached"), F.col("p.anchor_id").alias("p_anchors"),
                             F.col("p.positive_id").alias("p_ids"), F.col("p.positive_score").alias("p_scores"))
    wanted = stored(groups.drop("least").join(windows, "group").withColumnRenamed("reached", "least"), "windows")
    found = _with_blocks(wanted, blocks, count).mapInArrow(
        lambda it: _negatives(it, positives, negatives, lowest, highest),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
