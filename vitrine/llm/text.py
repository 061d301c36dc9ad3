"""Vectorised views of a batch of texts.

Texts arrive as Arrow string columns.  Their UTF-8 bytes already lie in one
buffer, so words and word hashes of a whole batch come from a few numpy passes
instead of a Python loop per document.  Work is done in slices of bounded size,
which keeps a task's memory independent of how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of a slice in text order: byte range, document and hash."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    shifted = values >> np.uint64(30)
    values ^= shifted
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= np.right_shift(values, np.uint64(27), out=shifted)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= np.right_shift(values, np.uint64(31), out=shifted)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(step):
        out = np.full(size, step, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return run(_STEP), run(_STEP_INVERSE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets between its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows [first, last) of at most ``limit`` bytes (or one longer row)
    with their bytes and offsets."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows, first + 4096)
        yield (first, last, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes other than ASCII white space, never across documents."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space = _IS_SPACE[data]
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    doc = np.searchsorted(offsets, starts, "right") - 1
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    codes *= up[:len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    return Words(starts, ends, doc, mix((total[ends] - total[starts]) * down[starts]))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and their documents.  A document with
    fewer words gives one shingle of all its words; one without words, none."""
    count = len(found.hashes)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(count, np.uint64)
    docs = found.doc
    first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    lengths = np.diff(np.r_[first, count])
    left = np.repeat(first + lengths, lengths) - np.arange(count)
    for k in range(size):
        fits = count - k
        if fits <= 0:
            break
        run[:fits] = np.where(left[:fits] > k, mix(run[:fits] * _STEP + found.hashes[k:]),
                              run[:fits])
    keep = left >= size
    keep[first[lengths < size]] = True
    return run[keep], docs[keep]


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One distinct integer per character (its packed UTF-8 bytes) and the offsets
    between documents counted in characters."""
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    codes = data[at].astype(np.uint32)
    if len(at) != len(data):
        width = np.diff(np.r_[at, len(data)])
        for k in range(1, 4):
            more = np.flatnonzero(width > k)
            codes[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return codes, np.r_[0, np.cumsum(lead)][offsets]
