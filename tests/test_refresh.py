"""The mart refresh: dependency order, skipped dependants, isolation of
failures."""

from __future__ import annotations

import os

from vitrine.plans import refresh


def _status(df):
    return {r.mart: r.status for r in df.collect()}


def test_only_builds_what_a_mart_needs(spark, sf0001, tmp_out):
    st = _status(refresh.refresh_marts(spark, sf0001, tmp_out, only=["channel_spend"]))
    assert st == {"flat_events": "ok", "channel_sessions": "ok", "channel_spend": "ok"}


def test_dependants_of_skipped_marts_are_skipped(spark, sf0001, tmp_out):
    st = _status(refresh.refresh_marts(spark, sf0001, tmp_out,
                                       only=["search_performance", "brand_summary"],
                                       skip=["channel_sessions"]))
    assert st["search_performance"] == "skipped"
    assert st["brand_summary"] == "ok"


def test_a_failing_mart_does_not_stop_the_others(spark, sf0001, tmp_out):
    # A data folder holding only the event export: paid-social marts fail.
    partial = os.path.join(tmp_out, "partial")
    os.makedirs(partial)
    os.symlink(os.path.join(sf0001, "web_events.parquet"), os.path.join(partial, "web_events.parquet"))
    st = _status(refresh.refresh_marts(spark, partial, os.path.join(tmp_out, "out"),
                                       only=["daily_kpi", "creative_appeal"]))
    assert st["daily_kpi"] == "ok"
    assert st["creative_performance"] == "failed"
    assert st["creative_appeal"] == "skipped"


def test_marts_without_events_survive_a_missing_export(spark, sf0001, tmp_out):
    partial = os.path.join(tmp_out, "partial")
    os.makedirs(partial)
    os.symlink(os.path.join(sf0001, "search_ads.parquet"), os.path.join(partial, "search_ads.parquet"))
    st = _status(refresh.refresh_marts(spark, partial, os.path.join(tmp_out, "out"),
                                       only=["daily_kpi", "brand_summary"]))
    assert st == {"flat_events": "failed", "daily_kpi": "skipped", "brand_summary": "ok"}
