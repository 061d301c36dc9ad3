"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere and catches every vector within a cap around it.
Directions come from random product codes: the vector space is turned at random and cut in
two halves, each half has a small set of random code words, and every pair of code words is a
direction.  So a few inner products tell all filters that catch a vector.  Vectors caught by a
common filter are compared exactly, in blocks, and every pair is counted in the first filter
that its vectors share.

The caps are as small as a required recall allows: pairs drawn at random with exactly the
wanted cosine must share a filter.  More alike vectors share one more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.tiles import in_tiles
from vitrine.session import shared_dir

CODES = 64
#: Vectors of one block in an exact comparison.
PIECE = 1024
_DRAWS = 4000


@lru_cache(maxsize=8)
def _code_words(size: int, words: int) -> np.ndarray:
    """Code words (CODES x 2 x words x size) in the coordinates of the vectors."""
    random = np.random.default_rng([size, words])
    out = np.zeros((CODES, 2, words, size))
    for code in out:
        turned, _ = np.linalg.qr(random.standard_normal((size, size)))
        for half, axes in zip(code, np.array_split(turned, 2)):
            drawn = random.standard_normal((words, len(axes))) @ axes
            half[:] = drawn / np.maximum(np.linalg.norm(drawn, axis=1, keepdims=True), 1e-300) / 2 ** 0.5
    return out


@lru_cache(maxsize=8)
def _cap(size: int, words: int, cosine: float, missed: float) -> float:
    """Least inner product by which a filter catches a vector: all but a share ``missed`` of
    random pairs with this cosine then have a common filter."""
    random = np.random.default_rng(size)
    one, other = random.standard_normal((2, _DRAWS, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = cosine * one + (1 - cosine ** 2) ** 0.5 * other
    best = np.full(_DRAWS, -np.inf)
    step = max(1, (1 << 20) // words ** 2)
    for front, back in _code_words(size, words):
        for a in range(0, _DRAWS, step):
            sums = [(rows @ front.T)[:, :, None] + (rows @ back.T)[:, None, :] for rows in (one[a:a + step], other[a:a + step])]
            best[a:a + step] = np.maximum(best[a:a + step], np.minimum(*sums).max((1, 2)))
    return float(np.quantile(best, missed)) - 1e-9


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """A list column of finite vectors other than zero, all of one size, as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def caught_by(rows: np.ndarray, words: int, cap: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter that catches a row, sorted by both."""
    found = []
    for number, (front, back) in enumerate(_code_words(rows.shape[1], words)):
        scores, rest = rows @ front.T, rows @ back.T
        # Only code words that some partner can still lift over the cap are listed.
        row, first = np.nonzero(scores >= cap - rest.max(1)[:, None])
        at, second = np.nonzero(scores[row, first][:, None] + rest[row] >= cap)
        found.append((row[at], (number * words + first[at]) * words + second))
    row, name = map(np.concatenate, zip(*found))
    order = np.lexsort((name, row))
    return row[order], name[order]


def _filtered(words: int, cosine: float, missed: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            widths = table["embedding"].combine_chunks().value_lengths().to_numpy()
            for size in np.unique(widths):
                part = table.filter(pa.array(widths == size))
                for a in range(0, len(part), 2048):
                    rows = part.slice(a, 2048).combine_chunks()
                    row, name = caught_by(unit_rows(rows["embedding"].combine_chunks(), int(size)), words,
                                          _cap(int(size), words, cosine, missed))
                    ends = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                    filters = pa.ListArray.from_arrays(pa.array(ends), pa.array(name.astype(np.int32)))
                    yield from rows.append_column("filters", filters).to_batches()
    return run


def _first_common(filters: pa.Array, current: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether ``current`` is the first filter that rows ``one`` and ``other`` share."""
    used = np.unique(np.r_[one, other])
    lists = filters.take(pa.array(used))
    row = np.repeat(np.arange(len(used)), lists.value_lengths().to_numpy())
    name = lists.flatten().to_numpy()
    row, name = row[name < current], name[name < current]
    names, place = np.unique(name, return_inverse=True)
    marks = np.zeros((len(used), max(len(names), 1)), bool)
    marks[row, place] = True
    marks = np.packbits(marks, axis=1)
    return ~(marks[np.searchsorted(used, one)] & marks[np.searchsorted(used, other)]).any(1)


def _links(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = unit_rows(table["embedding"].combine_chunks(), table["width"][0].as_py())
        alike = rows @ rows.T >= cosine
        tile, piece = table["tile"][0].as_py(), table["piece"].to_numpy()
        if tile["a"] != tile["b"]:
            alike &= piece[:, None] != piece[None, :]
        one, other = np.nonzero(np.triu(alike, 1))
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        if len(one):
            first = _first_common(table["filters"].combine_chunks(), table["filter"][0].as_py(), one, other)
            one, other = one[first], other[first]
        links = np.bincount(one, copies[other], len(node)) + np.bincount(other, copies[one], len(node))
        root, before = node.copy(), None
        while not np.array_equal(root, before):
            before = root.copy()
            np.minimum.at(root, one, root[other])
            np.minimum.at(root, other, root[one])
        kept = links > 0
        return pa.table({"node": node[kept], "links": links[kept].astype(np.int64), "root": root[kept]})
    return run


def _sound(vector: Column) -> Column:
    """Whether a vector has a direction: entries that are all finite and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def code_words(vectors: int) -> int:
    """Code words of each half: more vectors get more and smaller caps."""
    return max(4, round(8 * (vectors / 50_000) ** 0.25))


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, missed: float = 0.002) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors of at least this cosine), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own) for every id.

    At most a share ``missed`` of the links with exactly this cosine is expected to go
    unnoticed, and fewer of the others.  No link below it is made.  A vector that is NULL,
    empty or zero, or has NULL or non-finite entries, links with nothing, and vectors of
    different sizes don't link.  Rows that repeat an id are one vector; if they differ, one
    of the sound ones is chosen, always the same.  Rows without an id are left out.  An
    empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding").filter("id is not null")
    marked = rows.filter(_sound(F.col("embedding"))).withColumn(
        "mark", F.struct(F.xxhash64("embedding").alias("high"), F.xxhash64(F.lit(1), "embedding").alias("low")))
    named = marked.groupBy("id").agg(F.min("mark").alias("mark"))
    groups = named.groupBy("mark").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    words = code_words(groups.count())
    single = (marked.withColumnRenamed("id", "node").join(groups, ["node", "mark"]).dropDuplicates(["node"])
              .select("node", "copies", "embedding"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    caught = single.mapInArrow(_filtered(words, cosine, missed),
                               f"node long, copies long, embedding {kind}, filters array<int>").checkpoint()
    tiles = in_tiles(caught.withColumn("width", F.size("embedding")).withColumn("filter", F.explode("filters")),
                     ["width", "filter"], F.col("node"), PIECE)
    found = (tiles.groupBy("width", "filter", "tile")
             .applyInArrow(_links(cosine), "node long, links long, root long").checkpoint())
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (groups.join(links, "node", "left").join(roots, "node", "left")
               .select("mark", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("root", "node").alias("component_id")))
    return (rows.select("id").distinct().join(named, "id", "left").join(classes, "mark", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
