"""Sinks: mart writes, snapshot replacement, merges, range replacement,
retention and report exports.

Plain Parquet has no transactions, so every replacement is staged: the new
version is written to a fresh folder next to the target and swapped in by a
rename only after the write succeeded.  A failed job therefore leaves the
previous version in place, and one that was moved aside comes back if the swap itself
fails.  After a swap it stays beside the target under a ``.previous-…`` name: this module
never deletes a table, only copies that it has just made itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def swap_in(spark: SparkSession, staging: str, target: str) -> None:
    """Move a finished staging folder to ``target``.  The old target, if any, steps aside
    first and comes back if the move fails."""
    fs, tpath, jvm = _fs_and_path(spark, target)
    aside = None
    if fs.exists(tpath):
        aside = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}")
        if not fs.rename(tpath, aside):
            raise OSError(f"could not move {target} aside")
    try:
        moved = fs.rename(jvm.org.apache.hadoop.fs.Path(staging), tpath)
    except Py4JJavaError:
        moved = False
    if not moved:
        if aside:
            fs.rename(aside, tpath)
        raise OSError(f"could not move {staging} to {target}")


def write_mart(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               cluster_by: Sequence[str] = (), fmt: str = "parquet", spread: bool = False) -> str:
    """Replace the table at ``path``, partitioned and clustered.

    Rows are rebalanced on the partition columns: each folder gets few files, and adaptive
    execution splits a day that holds most of the rows over several tasks.  Event-level
    tables pass ``spread=True``: rows stay in their
    tasks (a hot day is written by many tasks instead of one), unsorted if the frame was read
    in a ``session.folder_session``.  Rows are sorted by the clustering columns so
    readers can skip row groups.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    out = df
    if partition_by and not spread:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    if cluster_by or (partition_by and not spread):
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    swap_in(spark, staging, path)
    return path


def replace_snapshot(df: DataFrame, path: str, **kwargs) -> bool:
    """Truncate and load: an empty batch leaves the old table alone.

    Returns whether the table was replaced.
    """
    if df.isEmpty():
        return False
    write_mart(df, path, **kwargs)
    return True


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: batch rows replace every target row with the same key.

    Implemented as a left-anti join on the batch's keys plus a union, so it
    is one shuffle of the target on the key (adaptive execution turns it
    into a broadcast when the batch's keys turn out small).  Exact repeats
    are collapsed.
    """
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch).distinct()


def merge_dates(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                date_col: str = "event_date") -> None:
    """Upsert into the table at ``path``, partitioned by ``date_col`` (one of the ``keys``),
    rewriting only the dates that occur in the batch.

    The merged dates are written beside the table first, since a partition cannot be read
    while it is replaced, and that copy is removed in the end.
    """
    dates = [row[0] for row in batch.select(date_col).distinct().collect()]
    target = spark.read.parquet(path)
    touched = target.filter(F.col(date_col).isin(*(d for d in dates if d is not None))
                            | (F.col(date_col).isNull() & F.lit(None in dates)))
    staging = f"{path.rstrip('/')}.merged-{uuid.uuid4().hex[:12]}"
    merged = merge_by_key(touched, batch, keys)
    merged.write.mode("errorifexists").parquet(staging)
    (spark.read.schema(merged.schema).parquet(staging).hint("rebalance", date_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path))
    fs, merged_path, _ = _fs_and_path(spark, staging)
    fs.delete(merged_path, True)


def replace_ranges(target: DataFrame, batches: DataFrame, date_col: str,
                   scope_col: str, order_col: str) -> DataFrame:
    """Apply landed re-fetches by scope and date range.

    A batch is the rows sharing (scope, order value).  Batches apply in
    order: each deletes the scope's rows whose date lies in the batch's
    [min, max] range, then appends its rows.  Equivalently a row survives
    unless a later batch of its scope spans its date, stored rows counting
    as earliest.  The batch ranges are expanded to one row per (scope, day)
    holding the latest covering batch, so the survival test is an equi-join
    on (scope, day) instead of a range join against every batch.
    """
    ranges = batches.groupBy(scope_col, order_col).agg(
        F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    cover = (ranges
             .select(scope_col, order_col,
                     F.explode(F.sequence("_lo", "_hi")).alias(date_col))
             .groupBy(scope_col, date_col)
             .agg(F.max(order_col).alias("_latest")))
    kept = target.join(cover.select(scope_col, date_col), [scope_col, date_col],
                       "left_anti")
    fresh = (batches.join(cover, [scope_col, date_col], "inner")
             .filter(F.col(order_col) == F.col("_latest"))
             .select(*target.columns))
    return kept.select(*target.columns).unionByName(fresh)


def apply_retention(df: DataFrame, as_of, days: int, date_col: str = "event_date") -> DataFrame:
    """Rows dated on or after as_of − days."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return df.filter(F.col(date_col) >= F.lit(as_of - dt.timedelta(days=days)))


class Export(NamedTuple):
    """What an export wrote: number of records, first and last ``event_date``."""

    rows: int
    first_date: dt.date | None
    last_date: dt.date | None


def export_json(df: DataFrame, path: str, order_by: Sequence[str]) -> Export:
    """Write a sorted report as JSON lines: one file, or several in order if it is large.

    The extract is written to a staging folder and swapped in only after the
    write succeeded, so the previous file survives a failure.  Counts and dates are taken
    from the written file, not by building the report again.  (An ``Observation`` would save
    that short read, but leaves the session unable to score MLlib models.)
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.orderBy(*order_by).write.mode("errorifexists").option("ignoreNullFields", "false").json(staging)
    day = F.col("event_date").cast("date") if "event_date" in df.columns else F.lit(None).cast("date")
    written = spark.read.schema(df.schema).json(staging).agg(
        F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date")).first()
    swap_in(spark, staging, path)
    return Export(**written.asDict())


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    Written as a grouped ``max`` over a struct led by ``order_col`` (the
    other columns break ties), so it is a partial-then-final aggregation:
    a key holding a large share of the rows is combined map-side instead
    of being sorted in one task as a window would be.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *rest]]
    ).select(*df.columns)


def save_model(model, path: str) -> str:
    """Save an MLlib model to a staging folder and swap it in."""
    spark = model_session()
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    model.save(staging)
    swap_in(spark, staging, path)
    return path


def model_session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is None:
        raise RuntimeError("no active Spark session")
    return active
