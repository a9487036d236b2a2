"""Work on groups of rows inside Arrow tasks, with a bound on a group's size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_pair_blocks(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal each group's rows so that every pair of its members meets in some task.

    A group with one block stays whole. A larger one is cut into ``blocks``
    parts by a hash of ``member``, and each pair of parts becomes a task group
    of its own, so no task ever holds more than two parts. Adds bigint ``task``.
    """
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (
        df.withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other")
    )


def by_task(df: DataFrame) -> DataFrame:
    """Bring the rows of each ``task`` together, one task group after another."""
    return df.repartition("task").sortWithinPartitions("task")


def each_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in sorted batches, joined across batches."""
    open_run: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if open_run and keys[start] != last:
                yield pa.Table.from_batches(open_run)
                open_run = []
            open_run.append(batch.slice(start, end - start))
            last = keys[start]
    if open_run:
        yield pa.Table.from_batches(open_run)


def linked_to(size: int, links: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` members, the first member of its linked set.

    ``links(x, rest)`` says which of the members ``rest`` link to x. A member
    is compared only with members that no earlier link has reached, so a set
    of members that mostly link to each other takes few comparisons.
    """
    first = np.arange(size)
    rest = np.arange(size)
    while len(rest):
        seed, rest = rest[0], rest[1:]
        todo = [seed]
        while todo and len(rest):
            hit = links(todo.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            first[found] = seed
            todo.extend(found.tolist())
    return first
