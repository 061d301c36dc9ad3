"""Exact global ranking without a single-partition window.

An unpartitioned ``row_number()`` or ``ntile()`` window moves every row
into one task.  Here the rows are range-partitioned on the full (unique)
ordering, numbered inside each range partition, and shifted by the sizes
of the partitions before them.  Only one count per partition reaches the
driver, so the work stays spread over the cluster for any row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = 1-based position of each row in ``order``; also
    return the row count.

    ``order`` must be a total order (end it with a unique key).  The range
    partitioning is checkpointed once so the per-partition counts and the
    numbering see the same partitions even if a task is recomputed.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # After the range shuffle each partition is sorted; the generated id is
    # (partition index << 33) + position, so it carries both parts at once.
    local = (df.repartitionByRange(partitions, *order)
             .sortWithinPartitions(*order)
             .withColumn("_mid", F.monotonically_increasing_id())
             .withColumn("_pid", F.shiftright("_mid", 33).cast("int"))
             .withColumn("_local", F.col("_mid").bitwiseAND((1 << 33) - 1) + 1)
             .drop("_mid"))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_n"]
    # One row per partition: a bounded, tiny side.
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    out = local.join(F.broadcast(off_df), "_pid")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_pid", "_local", "_offset"), running


def ntile_of(rank: Column, total: Column, buckets: int) -> Column:
    """NTILE's bucket of a 1-based rank among ``total`` rows.

    The first ``total mod buckets`` buckets hold one row more than the rest.
    """
    base = F.floor(total / F.lit(buckets))
    extra = total - base * F.lit(buckets)
    big = extra * (base + 1)
    in_big = F.floor((rank - 1) / (base + 1)) + 1
    in_small = extra + F.floor((rank - big - 1) / F.greatest(base, F.lit(1))) + 1
    return F.when(rank <= big, in_big).otherwise(in_small).cast("long")
