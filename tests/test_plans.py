"""Plan checks: every query stays on built-in expressions, and the
trailing-window marts push their shard-date bounds into the scan and read
only the columns they use."""

from __future__ import annotations

import inspect

import pytest

from pyspark.sql import DataFrameWriter

from tests.builders import event, frame, micros
from vitrine import jobs
from vitrine.operators import web
from vitrine.plans import refresh
from vitrine.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")
WRITING = {"flatten_events", "export_kpi_report", "load_competitor_ads", "discover_market_ads",
           "load_ad_spend", "load_ad_insights", "load_creatives", "load_search_ads",
           "revenue_anomalies", "user_clusters", "purchase_propensity", "weekly_model_refresh",
           "refresh_marts", "live_kpi_stream", "rfm_segments", "load_insight_breakdowns", "export_reports",
           "daily_kpi", "channel_sessions", "creative_performance", "reconcile_spend"}
LAZY = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
              and not name.startswith("_") and name not in WRITING)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_kpi", "channel_sessions"])
def test_written_marts_use_no_python(spark, sf0001, name):
    plan = _plan(getattr(web, name)(read_table(spark, sf0001, "web_events")))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["demographics", "interest_affinity", "channel_sessions",
                                  "landing_performance", "engagement_tiers", "referral_channels"])
def test_shard_bounds_reach_the_scan(spark, sf0001, name):
    plan = _plan(getattr(web, name)(read_table(spark, sf0001, "web_events")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "web_events" in line]
    assert scan and all("shard_date" in line and "PushedFilters" in line for line in scan)
    assert all("GreaterThanOrEqual(shard_date" in line or "EqualTo(shard_date" in line for line in scan)


def test_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(jobs.time_heatmap(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("user_properties", "geo", "device", "traffic_source"):
        assert unused not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("name", ["keyword_segments", "keyword_movers", "gap_opportunities"])
def test_top_n_per_group_limits_before_the_shuffle(spark, sf0001, name):
    # A partial group limit on the map side keeps at most n rows per group and
    # task, so a group holding most of the rows is never sorted whole in one task.
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)


@pytest.fixture()
def saved(monkeypatch):
    """Every frame written during the test, with the folder it went to."""
    frames, save = [], DataFrameWriter.save

    def record(writer, path=None, *args, **kwargs):
        frames.append((path, writer._df))
        return save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", record)
    return frames


def _export(spark, folder) -> str:
    rows = [event("session_start", f"u{i}", micros(2026, 1, 1 + i % 5), 1) for i in range(20)]
    frame(spark, rows).write.parquet(f"{folder}/web_events.parquet")
    return folder


def _sorted_for_folders(df) -> bool:
    """Whether a task sorts all its rows to write them folder by folder."""
    return "Sort" in _plan(df) or int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")) < 100


def test_flattened_events_are_written_unsorted(spark, tmp_out, saved):
    flat = jobs.flatten_events(spark, _export(spark, tmp_out), f"{tmp_out}/flat")
    assert [_sorted_for_folders(df) for path, df in saved if "/flat." in path] == [False]
    assert flat.count() == 20 and flat.select("local_date").distinct().count() == 5
    assert flat.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_the_refresh_stages_events_unsorted(spark, tmp_out, saved):
    refresh.refresh_marts(spark, _export(spark, tmp_out), f"{tmp_out}/marts", only=["funnel_dropoff"])
    assert [_sorted_for_folders(df) for path, df in saved if "/flat_events." in path] == [False]
