"""Resharding of a stored table with as few moved bytes as possible.

The old shards are the table's files. Each new shard has the same capacity in
bytes. Which old shard sends how much to which new one is a minimum-cost flow:
bytes that stay cost nothing, bytes that move cost one each. Shortest
augmenting paths first fill all arcs that stay and then those that move, and no
later path ever takes a byte back, so one pass over the shards solves it. It
moves exactly the bytes above capacity, which any solution must move.

Files are then cut into blocks of neighbouring rows. Blocks travel whole;
only a block that two or more transfers share is divided, largest documents
first, so that every shard ends within a small document of its capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.session import scratch_path

ROW_BYTES = 16  # what a row takes besides its text
BLOCK_BYTES = 16 * 1024 * 1024
SHARD_BLOCKS = 16  # blocks in a shard at least
BROADCAST_BLOCKS = 250_000  # about 30 MB of file names and numbers


class Transfer(NamedTuple):
    """Bytes ``low`` to ``high`` of an old shard that go to a new shard."""

    old: int
    low: int
    high: int
    shard: int


def transfers(old_sizes: Sequence[int], capacities: Sequence[int]) -> list[Transfer]:
    """The flow from old shards to new ones that moves the fewest bytes.

    Old shard i lives on as new shard i, if there is one. The capacities must
    sum to the sizes.
    """
    stays = [min(size, room) for size, room in zip(old_sizes, capacities)]
    stays += [0] * (len(old_sizes) - len(stays))
    plan = [Transfer(i, 0, n, i) for i, n in enumerate(stays) if n]
    room = [c - s for c, s in zip(capacities, stays + [0] * len(capacities))]
    target = 0
    for i, size in enumerate(old_sizes):
        low = stays[i]
        while low < size:
            while not room[target]:
                target += 1
            moved = min(size - low, room[target])
            plan.append(Transfer(i, low, low + moved, target))
            room[target] -= moved
            low += moved
    return plan


def divided(sizes: np.ndarray, shards: Sequence[int], wanted: Sequence[int]) -> np.ndarray:
    """A shard for each document, so that shards get about the ``wanted`` bytes.

    The largest documents go first, each to the shard that lacks most.
    """
    lacking = [(-w, s) for w, s in zip(wanted, shards)]
    heapq.heapify(lacking)
    out = np.empty(len(sizes), np.int64)
    for row in np.argsort(-sizes, kind="stable").tolist():
        lacks, shard = lacking[0]
        out[row] = shard
        heapq.heapreplace(lacking, (lacks + int(sizes[row]), shard))
    return out


def _dealt(rows: pa.Table, shares: pa.Table, at: str, size: str) -> pa.Table:
    """The rows of one block with the place in the block's share of a shard, and the shard."""
    rows = rows.sort_by(at)
    shard = divided(rows[size].to_numpy(), shares["shard"].to_pylist(), shares["wanted"].to_pylist())
    order = np.argsort(shard, kind="stable")
    _, first, counts = np.unique(shard[order], return_index=True, return_counts=True)
    place = np.arange(len(order)) - np.repeat(first, counts)
    rows = rows.take(pa.array(order)).drop_columns([at, size])
    return rows.append_column("place", pa.array(place)).append_column("shard", pa.array(shard[order]))


def reshard(spark: SparkSession, source: str, shards: int, text_column: str = "text",
            target: str | None = None) -> DataFrame:
    """Rewrite the Parquet table ``source`` as ``shards`` shards of near equal bytes.

    A row counts the UTF-8 bytes of its text (null: none) plus 16. The new
    table goes to ``target``, or to the shared checkpoint folder, with one
    folder ``_shard=N`` per shard; ``source`` stays as it is. Returns the new table:
    all columns, ``_shard``, and ``_slot``, the row's number in its shard
    from 0 without gaps.

    Blocks that go to one shard as a whole are written where they are read. Only
    the rows of divided blocks, at most one for each transfer, are brought together.

    Null columns and repeated rows are carried along. An empty table gives an
    empty result. Columns of ``source`` called ``_shard`` or ``_slot`` are left out.
    """
    table = spark.read.parquet(source).drop("_shard", "_slot")
    longest = "_" * max(map(len, table.columns))
    old, at, size, block, place = (longest + name for name in ("old", "at", "size", "block", "place"))  # no column is called so
    row_size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + ROW_BYTES
    placed = table.select("*", F.col("_metadata.file_path").alias(old), F.col("_metadata.row_index").alias(at), row_size.alias(size))
    files = [tuple(r) for r in placed.groupBy(old).agg(F.sum(size), F.count("*")).orderBy(old).collect()]
    total, rows = sum(f[1] for f in files), sum(f[2] for f in files)
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    plan = spark.createDataFrame(
        [(files[t.old][0], *t[1:]) for t in transfers([f[1] for f in files], capacities)],
        f"{old} string, low bigint, high bigint, shard bigint")

    # Small beside a shard, so that few blocks are divided.
    block_bytes = min(BLOCK_BYTES, total // shards // SHARD_BLOCKS)
    block_rows = max(1, block_bytes * rows // max(total, 1))
    placed = placed.withColumn(block, F.floor(F.col(at) / block_rows))
    blocks = placed.groupBy(old, block).agg(F.sum(size).alias("bytes"))
    start = F.coalesce(F.sum("bytes").over(Window.partitionBy(old).orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.least("high", F.col("start") + F.col("bytes")) - F.greatest("low", "start")
    shares = stored(
        blocks.withColumn("start", start).join(plan, old).withColumn("wanted", wanted)
        .where("wanted > 0").groupBy(old, block, "shard").agg(F.sum("wanted").alias("wanted"))
        .withColumn("shares", F.count("*").over(Window.partitionBy(old, block))),
        "shares")

    # One row for each block: small beside the rows, and broadcast up to a known number.
    alone = shares.where("shares = 1").select(old, block, "shard")
    alone = F.broadcast(alone) if alone.count() <= BROADCAST_BLOCKS else alone
    whole = placed.join(alone, [old, block]).select(
        *(placed[c] for c in table.columns), old, block, (F.col(at) - F.col(block) * block_rows).alias(place), F.col("shard").alias("_shard"))
    several = shares.where("shares > 1")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    parts = placed.join(F.broadcast(several.select(old, block).distinct()), [old, block], "left_semi").select(placed.columns)
    names = [*table.columns, old, block, place, "_shard"]
    dealt = parts.groupBy(old, block).cogroup(several.groupBy(old, block)).applyInArrow(
        lambda rows, own: _dealt(rows, own, at, size).rename_columns(names),
        f"{fields}, {old} string, {block} bigint, {place} bigint, _shard bigint")
    path = target or scratch_path(spark, "shards")
    every = whole.union(dealt)
    every.write.partitionBy("_shard").parquet(path)

    written = spark.read.schema(every.schema).parquet(path)
    group = ["_shard", old, block]
    before = Window.partitionBy("_shard").orderBy(old, block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(written.groupBy(*group).count().select(
        *group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset_")), "offsets")
    return written.join(offsets.withColumnRenamed("offset_", longest + "offset"), group).select(
        *table.columns, "_shard", (F.col(longest + "offset") + F.col(place)).alias("_slot"))
