"""Groups spelling variants: words that differ by one letter, led by the most frequent.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
That is so exactly when the lengths of their common prefix and common suffix reach the longer
length minus one.  So one half of the longer word is untouched, and words are dealt to groups
by the first and by the last half they would share.  Groups are compared as dense matrices of
code points, two blocks of words at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tiles import in_tiles
from vitrine.session import shared_dir

#: Code points of the words of one tile, and words of one block in it.
TILE_POINTS = 1 << 16
BLOCK = 128


def word_counts(runs: DataFrame, word: Column, shortest: int, least: int) -> DataFrame:
    """Distinct values of ``word`` over ``runs`` with their number ``n``, for those of at
    least ``shortest`` code points that occur at least ``least`` times."""
    counts = runs.groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    return counts.filter((F.char_length("word") >= shortest) & (F.col("n") >= least))


class Letters(NamedTuple):
    """Words as columns of small letter numbers, in reading order and from the end, padded
    with 0 to one more than the longest; and their lengths."""

    front: np.ndarray
    back: np.ndarray
    size: np.ndarray

    def block(self, first: int) -> Letters:
        part = slice(first, first + BLOCK)
        return Letters(self.front[:, part], self.back[:, part], self.size[part])


def letters(words: np.ndarray, width: int) -> Letters:
    """Code-point matrices of words (fixed-width unicode) of at most ``width`` letters."""
    points = words.astype(f"<U{width}").view(np.uint32).reshape(len(words), width)
    used, number = np.unique(np.append(points, np.uint32(0)), return_inverse=True)
    front = number[:-1].reshape(points.shape).astype(np.min_scalar_type(len(used)))
    size = np.char.str_len(words)
    place = size[:, None] - 1 - np.arange(width)
    back = np.where(place >= 0, np.take_along_axis(front, np.maximum(place, 0), 1), 0)
    return Letters(np.ascontiguousarray(front.T), np.ascontiguousarray(back.T, front.dtype), size)


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every column of ``one`` with every one of ``other``."""
    alike = np.ones((one.shape[1], other.shape[1]), bool)
    total = np.zeros(alike.shape, np.min_scalar_type(len(one)))
    for left, right in zip(one, other):
        alike &= left[:, None] == right
        total += alike
    return total


def single_edits(one: Letters, other: Letters) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``one`` with every word of ``other``: whether a single edit parts
    them, where the longer is as long as the matrices are; and their common prefix's length."""
    width = len(one.front)
    longer = (one.size[:, None] == width) | (other.size == width)
    # Padding matches padding, so a common part never ends before the shorter word does.
    shorter = np.minimum(one.size[:, None], other.size)
    prefix, suffix = (np.minimum(_shared(a, b), shorter) for a, b in ((one.front, other.front), (one.back, other.back)))
    return longer & (prefix + suffix >= width - 1) & (prefix < width), prefix


def _near_in_tile(table: pa.Table) -> pa.Table:
    """Near words of every word of a tile: their number and the most frequent one."""
    width, front, tile = (table[name][0].as_py() for name in ("width", "front", "tile"))
    table = table.sort_by([("shared", "ascending"), ("word", "ascending")])
    words = np.array(table["word"].to_pylist(), dtype=f"<U{width}")
    matrix = letters(words, width)
    keys = table["shared"].combine_chunks().dictionary_encode().indices.to_numpy()
    counts, piece = table["n"].to_numpy(), table["piece"].to_numpy()
    near = np.zeros(len(words), np.int64)
    best = np.full(len(words), -1)

    def take(row: np.ndarray, partner: np.ndarray) -> None:
        """Add ``partner`` to the near words of ``row``."""
        # Rows are sorted by word within a key, so of equal counts the smallest word comes first.
        order = np.lexsort((partner, -counts[partner], row))
        row, partner = row[order], partner[order]
        rows, first, found = np.unique(row, return_index=True, return_counts=True)
        near[rows] += found
        top, old = partner[first], best[rows]
        better = (old < 0) | (counts[top] > counts[old]) | ((counts[top] == counts[old]) & (top < old))
        best[rows[better]] = top[better]

    for a in range(0, len(words), BLOCK):
        last = keys[min(a + BLOCK, len(words)) - 1]
        for b in range(a, len(words), BLOCK):
            if keys[b] > last:
                break
            one, two = slice(a, a + BLOCK), slice(b, b + BLOCK)
            mask, prefix = single_edits(matrix.block(a), matrix.block(b))
            mask &= keys[one, None] == keys[two]
            if tile["a"] != tile["b"]:
                mask &= piece[one, None] != piece[two]
            if not front:
                # Words that also share their first half have met there.
                mask &= prefix < width // 2
            row, partner = np.nonzero(mask)
            if len(row):
                take(row + a, partner + b)
                if a != b:
                    take(partner + b, row + a)
    rows = np.flatnonzero(near)
    top = best[rows]
    return pa.table({"word": pa.array(words[rows].tolist(), pa.string()), "n_near": near[rows],
                     "near_n": counts[top], "near": pa.array(words[top].tolist(), pa.string())})


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most frequent of them (the
    smallest in code-point order among equals) as ``near`` with its count ``near_n``, for
    every word of ``counts`` (distinct ``word`` and ``n``) that has any."""
    size = F.char_length("word")
    sides = []
    for more in (0, 1):
        width = size + more
        for front in (True, False):
            half = F.floor(width / 2).cast("int")
            shared = F.left("word", half) if front else F.right("word", half)
            sides.append(F.struct(width.alias("width"), F.lit(front).alias("front"), shared.alias("shared")))
    rows = counts.select("word", "n", F.explode(F.array(*sides)).alias("side")).select("word", "n", "side.*")
    most = F.greatest(F.lit(2), F.lit(TILE_POINTS) / F.col("width"))
    tiles = in_tiles(rows, ["width", "front", "shared"], F.col("word"), most)
    # Small groups of one width are compared together, as many as fill a tile.
    points = F.broadcast(rows.groupBy("width").agg(F.count("*").alias("rows")))
    bundle = F.pmod(F.xxhash64("shared"), F.ceil(F.col("rows") / most)).cast("int")
    found = (tiles.join(points, "width").withColumn("bundle", bundle).drop("rows")
             .groupBy("width", "front", "bundle", "tile")
             .applyInArrow(_near_in_tile, "word string, n_near long, near_n long, near string"))
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.order")).alias("near_n")))


def spelling_variants(counts: DataFrame, dominance: float = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of
    ``counts`` (distinct words ``word`` with their number ``n``).

    A word's form is its most frequent near word if that is at least ``dominance`` times
    as frequent, else NULL.  Its root is the last word that following forms leads to, the
    word itself if it has no form.  Words of any length are compared whole; an empty table
    gives an empty result.
    """
    shared_dir(counts.sparkSession)
    counts = counts.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    led = F.col("near_n") >= dominance * F.col("n")
    known = (counts.join(near_words(counts), "word", "left")
             .select("word", F.when(led, F.col("near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("near_n")).alias("form_n"))
             .checkpoint())
    # Every step doubles the distance followed.  Counts grow along the way, so there are no circles.
    ways = known.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = (ways.join(ahead, "root", "left")
                .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
                .checkpoint())
        if not ways.agg(F.max("moved")).first()[0]:
            break
        ways = ways.drop("moved")
    return (known.join(ways.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
