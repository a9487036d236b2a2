"""Words of text columns as 64-bit hashes, computed for many texts at once.

A text column of an Arrow batch is one long byte buffer. Finding word borders
and hashing the words on that buffer needs a few numpy passes over the bytes
and no Python object per word. Words are runs of bytes outside a separator
set; all separators are ASCII, so UTF-8 characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at once; about 50 bytes of working memory for each.
PIECE_BYTES = 2 * 1024 * 1024

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD1342543DE82EF95)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_EXACT = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    """Words of consecutive texts; text t owns words first[t] to first[t+1]."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # text t is data[offsets[t]:offsets[t+1]]
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` text bytes, or one long text each."""
    _, offsets = text_buffer(batch.column(column))
    row, rows = 0, batch.num_rows
    while row < rows:
        upto = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        upto = min(max(upto, row + 1), rows)
        yield batch.slice(row, upto - row)
        row = upto


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside``, cut where a text ends."""
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[1:-1]
    before[cuts[cuts < n]] = False
    after[cuts[cuts > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """One hash for the bytes of each span, the same wherever the span stands."""
    if not len(starts):
        return np.empty(0, np.uint64)
    return sequence_hashes((_FOLDED if fold_case else _EXACT)[data], starts, ends)


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the codes of each span, the same wherever the span stands."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts])


def _single_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bytes of letters in scripts without spaces: Chinese, Japanese and Thai."""
    first = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    thai = np.flatnonzero(data == 0xE0)
    thai = thai[np.isin(data[thai + 1], (0xB8, 0xB9))]
    first = np.concatenate([first, thai])
    return first, first + 2


def words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = False,
          single_letters: bool = False) -> Words:
    """The words of every text; ``fold_case`` treats A-Z as a-z.

    With ``single_letters`` each letter of a script without spaces is a word.
    """
    data, offsets = text_buffer(column)
    if single_letters and len(data):
        first, last = _single_letters(data)
        if len(first):
            inside = ~separators[data]
            starts, ends = runs_of(inside, offsets)
            starts = np.union1d(starts, np.concatenate([first, (last + 1)[np.append(inside, False)[last + 1]]]))
            # A word ends where the next one begins, or where the run does.
            run_end = ends[np.searchsorted(ends, starts, side="right")]
            ends = np.minimum(run_end, np.append(starts[1:], len(data)))
            return Words(data, offsets, starts, ends, span_hashes(data, starts, ends, fold_case), np.searchsorted(starts, offsets))
    starts, ends = runs_of(~separators[data], offsets) if len(data) else (np.empty(0, np.int64),) * 2
    return Words(data, offsets, starts, ends, span_hashes(data, starts, ends, fold_case),
                 np.searchsorted(starts, offsets))


def chained(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbours."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    run = hashes[:n].copy()
    for k in range(1, size):
        run *= _STEP
        run += hashes[k:k + n]
    return mix(run + np.uint64(size))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles by text, and where each text's begin.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    counts = w.counts
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(per_text)))
    out = np.empty(first[-1], np.uint64)
    full = np.ones(first[-1], bool)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            rows = w.first[short]
            run = w.hashes[rows].copy()
            for k in range(1, n):
                run = run * _STEP + w.hashes[rows + k]
            out[first[short]] = mix(run + np.uint64(n))
            full[first[short]] = False
    if full.any():
        runs = chained(w.hashes, size)
        left = np.repeat(w.first[1:], counts) - np.arange(w.first[-1])  # words to the text's end
        out[full] = runs[left[:len(runs)] >= size]
    return out, first
