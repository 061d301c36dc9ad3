"""Groups of rows cut into tiles, so that every two rows of a group meet without one task
having to hold the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(rows: DataFrame, key: list[str], place: Column, most: Column | int) -> DataFrame:
    """Rows of groups with at least two rows, each with ``tile`` (the numbers of its two
    pieces) and ``piece``.

    A group is cut into pieces of about ``most`` rows by the hash of ``place``, and there is
    a tile for every two pieces and one for each piece with itself.  Two rows of a group
    share exactly one tile whose two pieces are theirs.  Ordinary groups are one tile; a
    row of a group of n pieces is sent n times.
    """
    sizes = rows.groupBy(*key).agg(F.count("*").alias("_size")).filter("_size > 1")
    pieces = F.ceil(F.col("_size") / most).cast("int")
    piece = F.col("piece")
    return (rows.join(sizes, key)
            .withColumn("piece", F.pmod(F.xxhash64(place), pieces).cast("int"))
            .withColumn("tile", F.explode(F.transform(
                F.sequence(F.lit(0), pieces - 1),
                lambda other: F.struct(F.least(piece, other).alias("a"), F.greatest(piece, other).alias("b")))))
            .drop("_size"))
