"""Packing of tokenised documents into sequences of a fixed length.

Harmonic packing: a piece longer than 1/(k+1) and no longer than 1/k of a
sequence belongs to class k, and k pieces of that class always fit into one
sequence. Classes need no search for free room and no state shared between
workers. A piece that would leave too much of its share of the sequence empty
is cut at the size of the next class, which wastes nothing.
"""

from __future__ import annotations

import base64
import itertools
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits text into the parts inside which the vocabulary's byte pairs merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A piece may leave this share of its room in a sequence empty.
SPARE = 1 / 64

# Bytes of token ids in one batch of results.
BATCH_BYTES = 8 * 1024 * 1024


@cache
def encoding(ranks_path: str, special_tokens: tuple[tuple[str, int], ...] = ()):
    """The byte-level tokenizer of a rank file (``base64-token rank`` lines)."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(special_tokens))


@cache
def piece_lengths(tokens: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """Cut a remainder shorter than a sequence: (length, class) of each piece."""
    cut = []
    while tokens:
        k = capacity // tokens
        if tokens < (1 - SPARE) * (capacity // k):
            k += 1
        length = min(tokens, capacity // k)
        cut.append((length, k))
        tokens -= length
    return tuple(cut)


class _Sequences:
    """Rows of finished sequences of one worker."""

    def __init__(self, worker: int) -> None:
        self.ids = itertools.count(worker << 33)
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, pieces: list[tuple]) -> None:
        sequence, offset = next(self.ids), 0
        for name, start, ids, doc_tokens in pieces:
            self.rows.append((name, start, len(ids) // 4, doc_tokens, sequence, offset, ids))
            offset += len(ids) // 4
            self.bytes += len(ids)

    def taken(self, id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        types = [id_type, *[pa.int64()] * 5, pa.binary()]
        self.rows, self.bytes = [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def _pack(batches: Iterator[pa.RecordBatch], ranks_path: str, end_id: int, capacity: int,
          special_tokens: tuple[tuple[str, int], ...]) -> Iterator[pa.RecordBatch]:
    tokenizer = encoding(ranks_path, special_tokens)
    out = _Sequences(TaskContext.get().partitionId())
    waiting: dict[int, list[tuple]] = defaultdict(list)
    id_type = pa.int64()
    for batch in batches:
        id_type = batch.column("id").type
        for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            content = text.as_py() or ""
            special = any(token in content for token, _ in special_tokens)
            tokens = array("I", tokenizer.encode(content, allowed_special="all") if special else tokenizer.encode_ordinary(content))
            tokens.append(end_id)
            ids, total, start = tokens.tobytes(), len(tokens), 0
            while total - start >= capacity:
                out.add([(name, start, ids[4 * start:4 * (start + capacity)], total)])
                start += capacity
            for length, k in piece_lengths(total - start, capacity):
                waiting[k].append((name, start, ids[4 * start:4 * (start + length)], total))
                start += length
                if len(waiting[k]) == k:
                    out.add(waiting.pop(k))
            if out.bytes >= BATCH_BYTES:
                yield out.taken(id_type)
    # What is left in the classes, less than one sequence each, goes end to end.
    room, last = capacity, []
    for name, start, ids, total in itertools.chain(*(waiting[k] for k in sorted(waiting))):
        while ids:
            part, ids = ids[:4 * room], ids[4 * room:]
            last.append((name, start, part, total))
            start += len(part) // 4
            room -= len(part) // 4
            if not room:
                out.add(last)
                room, last = capacity, []
    if last:
        out.add(last)
    yield out.taken(id_type)


def pack(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
         end_id: int = 1, capacity: int = 2048, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Pack the tokens of every document, ``end_id`` appended, into sequences.

    ``ranks_path`` is a file of byte-pair ranks that every executor can open.
    Returns one row per piece: ``id_column``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids``, the token ids as little-endian unsigned 32-bit
    integers. Sequences hold at most ``capacity`` tokens; the trainer pads
    the rest. Each worker leaves at most one sequence partly filled.

    A null or empty text is a document of ``end_id`` alone. Rows with null or
    repeated ids are packed one by one. An empty table gives an empty result.
    Each string in ``special_tokens`` becomes its id; without them such strings
    are ordinary text. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    known = tuple((special_tokens or {}).items())
    return source.mapInArrow(
        lambda it: _pack(it, ranks_path, end_id, capacity, known),
        f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    ).withColumnRenamed("id", id_column)
