"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is one or more 64-bit words, each cut into four segments with their own index.  With
s segments, codes within distance s * (r + 1) - 1 of a query agree with it in some segment
up to r bits.  The search looks up
segment values at radius 0, 1, 2, ... and checks the codes found there, and stops as soon
as the k-th best distance is one that the radius provably covers.

Codes and queries are dealt to blocks of bounded size; each pair of blocks is one task's
work, and only the k best of every block meet in the final ranking.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 16
_PER_WORD = 64 // WIDTH
BLOCK_CODES = 8192
BLOCK_QUERIES = 1024


def sign_code(vector: Column) -> Column:
    """Code of a vector (array<bigint>, 64 components a word): bit i is set if component i is
    positive.  Missing components count as not positive; a missing vector has no code."""
    @F.arrow_udf("array<bigint>")
    def run(column: pa.Array) -> pa.Array:
        size = np.array(pc.fill_null(pc.list_value_length(column), 0), np.int64)
        words = np.maximum(-(-size // 64), 1)
        width = int(words.max(initial=1)) * 64
        bits = np.zeros((len(size), width), bool)
        bits[np.arange(width) < size[:, None]] = np.array(pc.fill_null(pc.greater(pc.list_flatten(column), 0), False))
        codes = np.packbits(bits, axis=1, bitorder="little").view("<i8")
        kept = codes[np.arange(width // 64) < words[:, None]]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(words)], pa.int32()), pa.array(kept, pa.int64()),
                                        mask=pc.is_null(column))
    return run(vector)


def _flips(radius: int) -> np.ndarray:
    return np.array([sum(1 << i for i in at) for at in combinations(range(WIDTH), radius)], np.int64)


class SegmentIndex:
    """Codes of one block, findable by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids, self.tables = codes, ids, []
        for s in range(codes.shape[1] * _PER_WORD):
            values = self._segment(codes.T, s).astype(np.int64)
            order = np.argsort(values, kind="stable")
            self.tables.append((order, np.searchsorted(values[order], np.arange((1 << WIDTH) + 1))))

    @staticmethod
    def _segment(words: np.ndarray, s: int) -> np.ndarray:
        return words[s // _PER_WORD] >> np.uint64(s % _PER_WORD * WIDTH) & np.uint64(0xFFFF)

    def search(self, code: np.ndarray, own: int, k: int, flips: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes other than ``own``; ties go to small ids."""
        seen = self.ids == own
        ids, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(WIDTH + 1):
            if radius == len(flips):
                flips.append(_flips(radius))
            fresh = np.zeros(len(self.codes), bool)
            for s, (order, starts) in enumerate(self.tables):
                value = int(self._segment(code, s))
                at = value ^ flips[radius]
                first, size = starts[at], starts[at + 1] - starts[at]
                first, size = first[size > 0], size[size > 0]
                ends = np.cumsum(size)
                fresh[order[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]] = True
            new = np.flatnonzero(fresh & ~seen)
            seen[new] = True
            ids = np.r_[ids, self.ids[new]]
            distances = np.r_[distances, np.bitwise_count(self.codes[new] ^ code).sum(1, dtype=np.int64)]
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            if len(ids) == k and distances[-1] < len(self.tables) * (radius + 1) or seen.all():
                break
        return ids, distances


def _code_rows(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Codes as rows of equally many words; shorter ones end in zeros."""
    parts = [(np.array(pc.list_value_length(c), np.int64), np.array(pc.list_flatten(c), np.int64)) for c in columns]
    width = max((int(size.max()) for size, _ in parts if len(size)), default=1)
    out = []
    for size, values in parts:
        rows = np.zeros((len(size), width), np.uint64)
        rows[np.arange(width) < size[:, None]] = values.view(np.uint64)
        out.append(rows)
    return out


def _search_block(k: int):
    def run(codes: pa.Table, queries: pa.Table) -> pa.Table:
        column = lambda table, name: table.column(name).to_numpy()
        known, asked = _code_rows(codes.column("code"), queries.column("code"))
        index = SegmentIndex(known, column(codes, "id"))
        flips: list[np.ndarray] = []
        rows = [(own, *index.search(code, own, k, flips)) for own, code in
                zip(column(queries, "id"), asked)] if codes.num_rows else []
        count = [len(r[1]) for r in rows]
        join = lambda i: np.concatenate([r[i] for r in rows]) if rows else np.zeros(0, np.int64)
        return pa.table({"id": np.repeat(np.array([r[0] for r in rows], np.int64), count),
                         "neighbour": join(1).astype(np.int64), "distance": join(2).astype(np.int32)})
    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k codes nearest to each query, from ``codes`` and ``queries`` (id, code),
    where a code is a long or an array of longs.

    Returns id, rank (from 1), neighbour and distance in bits.  A query's own id is never
    its neighbour; equal distances rank by id.  Rows without an id or code are left out,
    repeated rows count once.
    """
    code = lambda d: F.when(F.col("code").isNotNull(), F.array("code")) if dict(d.dtypes)["code"] == "bigint" else F.col("code")
    codes, queries = (d.select("id", code(d).alias("code")).dropna().dropDuplicates(["id"]) for d in (codes, queries))
    blocks, chunks = (max(1, -(-d.count() // size)) for d, size in ((codes, BLOCK_CODES), (queries, BLOCK_QUERIES)))
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    left = codes.select("id", "code", deal(blocks).alias("block"), every(chunks).alias("chunk"))
    right = queries.select("id", "code", every(blocks).alias("block"), deal(chunks).alias("chunk"))
    found = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(
        _search_block(k), "id long, neighbour long, distance int")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return found.select("id", rank.alias("rank"), "neighbour", "distance").filter(F.col("rank") <= k)
