"""The live KPI stream: same result for any split of the input into
batches, no double counting after a restart, equal to a batch count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vitrine.streaming import live_kpi


def _expected(events):
    ident = [c for c in events.columns if c not in live_kpi.SHARD_COLUMNS]
    distinct = events.dropDuplicates(ident)
    return {r.local_date: tuple(r)[1:] for r in live_kpi.day_kpis(live_kpi.project_events(distinct)).collect()}


def _land(events, folder, shards, prefix="shard", per_file=20):
    """Write the shard days into ``folder`` (the landing area), a few days
    per file."""
    for i in range(0, len(shards), per_file):
        part = events.filter(F.col("shard_date").isin(shards[i:i + per_file])).coalesce(1)
        part.write.parquet(os.path.join(folder, f"{prefix}-{i:03d}"))


def _run(spark, folder, root, schema, per_trigger=None):
    q = live_kpi.start_live_kpis(spark, folder, schema, f"{root}/store", f"{root}/results",
                                 f"{root}/ckpt", max_files_per_trigger=per_trigger)
    q.awaitTermination()
    return {r.local_date: tuple(r)[1:] for r in live_kpi.read_results(spark, f"{root}/results").collect()}


def test_stream_matches_batch_for_any_split(spark, sf0001, tmp_out):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    shards = sorted(r.shard_date for r in events.select("shard_date").distinct().collect())
    landing = os.path.join(tmp_out, "landing")
    _land(events, landing, shards)
    expected = _expected(events)
    one_go = _run(spark, landing, os.path.join(tmp_out, "a"), events.schema)
    by_file = _run(spark, landing, os.path.join(tmp_out, "b"), events.schema, per_trigger=1)
    assert one_go == expected
    assert by_file == expected


def test_restart_does_not_double_count(spark, sf0001, tmp_out):
    events = spark.read.parquet(os.path.join(sf0001, "web_events.parquet"))
    shards = sorted(r.shard_date for r in events.select("shard_date").distinct().collect())
    landing = os.path.join(tmp_out, "landing")
    half = len(shards) // 2
    _land(events, landing, shards[:half])
    root = os.path.join(tmp_out, "r")
    _run(spark, landing, root, events.schema)
    _land(events, landing, shards[half:], prefix="late")
    again = _run(spark, landing, root, events.schema)
    assert again == _expected(events)
