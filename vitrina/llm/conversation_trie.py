"""The prefix tree of all conversations.

Conversations that begin with the same turns share work, such as cached model
states. Every distinct beginning is a node here, with its members and what
sharing it saves.

A turn is named by 16 bytes, a digest of its role and text read as a big-endian
number, so a conversation is one byte string and its prefixes are those of the
string. Equal conversations become one string with a count. The strings are put
in order, and tasks build adaptive radix trees over stretches of them: nodes
hold 16, 48 or 256 children, whichever is enough, and bytes without a branch
are skipped. Only depths at which a turn ends give nodes of the result.

Two neighbouring trees share the nodes above the place where the order was cut.
Their numbers are sums, so the parts are added, and what both trees counted
is taken off again. No node's members are ever brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored

ID_BYTES = 16

TREE_BYTES = 16 * 1024 * 1024  # of paths in one tree

_NODE = ("key binary, parent binary, depth bigint, conv {id}, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends string")
_EDGE = "part int, is_last boolean, path binary, chars array<int>"
_EMPTY = hashlib.sha256().hexdigest()


class Sequence(NamedTuple):
    """A distinct conversation: its turns' ids end to end, their lengths, and who has it."""

    path: bytes
    chars: list[int]
    count: int
    conv: int
    ends: str


class RadixNode:
    """A node of the tree: the bytes skipped before it, and its children by their next byte.

    Up to 16 children stand beside a list of their bytes, up to 48 behind a
    table of 256 places, and more in a table of their own.
    """

    __slots__ = ("skipped", "places", "children", "sequence", "ends_here")

    def __init__(self, skipped: bytes, sequence: Sequence, ends_here: bool) -> None:
        self.skipped, self.sequence, self.ends_here = skipped, sequence, ends_here
        self.places: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.places is None:
            return self.children[byte]
        if len(self.places) <= 16:
            at = self.places.find(byte)
            return self.children[at] if at >= 0 else None
        at = self.places[byte]
        return self.children[at - 1] if at else None

    def add(self, byte: int, node: RadixNode) -> None:
        if self.places is not None and len(self.children) == 48:
            by_byte: list[RadixNode | None] = [None] * 256
            for b, at in enumerate(self.places):
                if at:
                    by_byte[b] = self.children[at - 1]
            self.places, self.children = None, by_byte
        elif self.places is not None and len(self.places) == 16:
            table = bytearray(256)
            for at, b in enumerate(self.places):
                table[b] = at + 1
            self.places = table
        if self.places is None:
            self.children[byte] = node
            return
        self.children.append(node)
        if len(self.places) == 256:
            self.places[byte] = len(self.children)
        else:
            self.places.append(byte)


def _common(a: bytes, b: bytes) -> int:
    """Number of first bytes that are equal."""
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (different.bit_length() + 7) // 8


def radix_tree(sequences: list[Sequence]) -> RadixNode:
    """The tree over distinct sequences, which must come in order of their paths."""
    root = RadixNode(b"", sequences[0], False)
    for sequence in sequences:
        node, at, path = root, 0, sequence.path
        while True:
            if not path.startswith(node.skipped, at):
                same = _common(node.skipped, path[at:at + len(node.skipped)])
                lower = RadixNode(node.skipped[same + 1:], node.sequence, node.ends_here)
                lower.places, lower.children = node.places, node.children
                byte, node.skipped, node.ends_here = node.skipped[same], node.skipped[:same], False
                node.places, node.children = bytearray(), []
                node.add(byte, lower)
            at += len(node.skipped)
            if at == len(path):
                node.ends_here, node.sequence = True, sequence
                break
            below = node.child(path[at])
            if below is None:
                node.add(path[at], RadixNode(path[at + 1:], sequence, True))
                break
            node, at = below, at + 1
    return root


def _key(above: bytes, turn: bytes) -> bytes:
    """The name of a node from its parent's name and its last turn."""
    return hashlib.md5(above + turn).digest()


def tree_nodes(sequences: list[Sequence]) -> list[list]:
    """The nodes at which a turn ends, as rows of the result's sums."""
    rows: list[list] = [[_key(b"", b""), None, 0, None, 0, 0, 0, 0, None]]
    above, chars = [-1], [0]
    todo = [(radix_tree(sequences), 0, 0)]
    while todo:
        node, start, row = todo.pop()
        end = start + len(node.skipped)
        path, lengths = node.sequence.path, node.sequence.chars
        for depth in range(rows[row][2] + 1, end // ID_BYTES + 1):
            parent = rows[row][0]
            above.append(row)
            chars.append(lengths[depth - 1])
            row = len(rows)
            rows.append([_key(parent, path[(depth - 1) * ID_BYTES:depth * ID_BYTES]), parent, depth, None, 0, 0, 0, 0, None])
        if node.ends_here:
            rows[row][3], rows[row][4], rows[row][8] = node.sequence.conv, node.sequence.count, node.sequence.ends
        todo.extend((child, end + 1, row) for child in node.children if child is not None)
    for at in range(len(rows) - 1, -1, -1):  # children stand below their parents
        row = rows[at]
        row[6] = row[6] or 1
        row[7] += (row[4] - 1) * chars[at]
        if at:
            parent_row = rows[above[at]]
            parent_row[3] = row[3] if parent_row[3] is None else min(parent_row[3], row[3])
            parent_row[4] += row[4]
            parent_row[5] += 1
            parent_row[6] += row[6]
            parent_row[7] += row[7]
    return rows


def counted_twice(last: bytes, first: bytes, chars: list[int]) -> list[list]:
    """What to add to the nodes that two neighbouring trees share.

    ``last`` is the last path of one tree, ``first`` the first of the next one.
    """
    shared = _common(last, first) // ID_BYTES
    no_leaf = shared * ID_BYTES == len(last)
    rows, key, parent = [], _key(b"", b""), None
    saved = sum(chars[:shared])
    for depth in range(shared + 1):
        rows.append([key, parent, depth, None, 0, -(depth < shared), -no_leaf, saved, None])
        if depth < shared:
            saved -= chars[depth - 1] if depth else 0
            parent, key = key, _key(key, first[depth * ID_BYTES:(depth + 1) * ID_BYTES])
    return rows


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(id_type: pa.DataType, edges: bool) -> pa.Schema:
    long = pa.int64()
    fields = [("key", pa.binary()), ("parent", pa.binary()), ("depth", long), ("conv", id_type), ("n_convs", long),
              ("n_children", long), ("n_leaves", long), ("saved_tokens", long), ("ends", pa.string())]
    if edges:
        fields += [("part", pa.int32()), ("is_last", pa.bool_()), ("path", pa.binary()), ("chars", pa.list_(pa.int32()))]
    return pa.schema(fields)


def _trees(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of trees over ordered sequences, and the task's first and last path."""
    part = TaskContext.get().partitionId()
    waiting: list[Sequence] = []
    size, before, schema = 0, None, None
    none = [None] * 9

    def finished() -> pa.RecordBatch:
        rows = tree_nodes(waiting)
        if before is None:
            edges = [[*none, part, False, waiting[0].path, waiting[0].chars]]
        else:
            rows += counted_twice(before, waiting[0].path, waiting[0].chars)
            edges = []
        return _batch([[*row, None, None, None, None] for row in rows] + edges, schema)

    for batch in batches:
        schema = schema or _schema(batch.schema.field("conv").type, edges=True)
        for row in zip(*(batch.column(c).to_pylist() for c in Sequence._fields)):
            waiting.append(Sequence(*row))
            size += len(waiting[-1].path)
            if len(waiting) >= most or size >= TREE_BYTES:
                yield finished()
                before, waiting, size = waiting[-1].path, [], 0
    if waiting:
        yield finished()
        before = waiting[-1].path
    if before is not None:
        yield _batch([[*none, part, True, before, []]], schema)


def _seams(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("last", "first", "chars")))
        yield _batch([row for seam in rows for row in counted_twice(*seam)], _schema(id_type, edges=False))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each run of equal sequences, joined by commas, however many they are."""
    last, digest = None, None
    for batch in batches:
        done = []
        sequences, ids = batch.column("sequence").to_pylist(), batch.column("conv").to_pylist()
        for sequence, conv in zip(sequences, ids):
            if sequence == last:
                digest.update(b",%d" % conv)
            else:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = sequence, hashlib.sha256(b"%d" % conv)
        yield _digest_batch(done)
    yield _digest_batch([] if last is None else [(last, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return _batch(rows, pa.schema([("sequence", pa.binary()), ("ends", pa.string())]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                      turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                      in_tree: int = 20_000) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has a row per turn; ``conversations`` may name further conversations, by
    ``id_column``, that have no turns. Columns: ``id_column``, the smallest
    member; ``depth`` in turns; ``parent_`` and ``id_column``, the parent's
    smallest member (null for the root); ``n_convs``, members; ``n_children``;
    ``n_leaves``, nodes without children at or below it; ``saved_tokens``, the
    characters of last turns that members need not repeat, summed over the node
    and all below it; ``ends_sha256``, SHA-256 of the comma-joined ascending
    ids of the members that end here.

    Turns are taken in order of ``turn_column``, null first, ties by a digest of
    role and text; a repeated row is one more turn. Null roles and texts are
    empty. Rows with a null id belong to no conversation. Without conversations
    the result is empty. Other columns are ignored. Ids must be whole numbers.
    The ids of one conversation's turns, not their texts, are held together, and
    one tree holds ``in_tree`` distinct conversations at most.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    named = turns.select(F.col(id_column).alias("conv"), F.struct(
        F.col(turn_column).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col(id_column).alias("conv")), allowMissingColumns=True)
    id_type = named.schema["conv"].dataType.simpleString()
    whole = named.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.col("turns.id"), ""))
    whole = stored(whole.select("conv", path.alias("path"), F.col("turns.chars").alias("chars"))
                   .withColumn("sequence", F.unhex(F.md5("path"))), "conversations")

    digests = whole.select("sequence", "conv").repartition("sequence").sortWithinPartitions("sequence", "conv").mapInArrow(
        _digests, "sequence binary, ends string")
    distinct = whole.groupBy("sequence").agg(
        F.first("path").alias("path"), F.first("chars").alias("chars"), F.count("*").alias("count"), F.min("conv").alias("conv"))
    sequences = stored(distinct.join(digests, "sequence").select(*Sequence._fields), "sequences")

    parts = stored(sequences.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        lambda it: _trees(it, in_tree), f"{_NODE.format(id=id_type)}, {_EDGE}"), "trees")
    following = F.lead(F.struct("path", "chars")).over(Window.orderBy("part", "is_last"))
    seams = parts.where("part is not null").select("part", "is_last", "path", "chars").withColumn("next", following)
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "tinyint": pa.int8()}[id_type]
    shared = seams.where("is_last and next is not null").select(
        F.col("path").alias("last"), F.col("next.path").alias("first"), F.col("next.chars").alias("chars")).mapInArrow(
        lambda it: _seams(it, arrow_type), _NODE.format(id=id_type))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = stored(parts.where("key is not null").select(shared.columns).union(shared).groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv").alias("conv"),
        *(F.sum(c).alias(c) for c in sums), F.max("ends").alias("ends")), "nodes")

    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv"))
    return nodes.join(parents, "parent", "left").select(
        F.col("conv").alias(id_column), "depth", F.col("parent_conv").alias(f"parent_{id_column}"), *sums[:3], "saved_tokens",
        F.coalesce("ends", F.lit(_EMPTY)).alias("ends_sha256"))
