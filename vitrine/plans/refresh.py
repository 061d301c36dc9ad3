"""Mart refresh and weekly model refresh.

``refresh_marts`` rebuilds a chosen set of marts in dependency order.  Two
marts feed others — the channel session mart (spend reconciliation and
search performance read it) and the creative performance mart (appeal and
fatigue read it) — so they are written first and their dependants read
the written tables back, which also cuts the lineage of later stages.  A
failing mart is recorded and the refresh goes on; marts that depend on a
failed or skipped mart are skipped and reported.
"""

from __future__ import annotations

import time
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from vitrine.config import AS_OF, DEFAULT_DAY
from vitrine.operators import market, models, revenue, search, social, web
from vitrine.session import folder_session
from vitrine.sources import sinks
from vitrine.sources.tables import read_table


@dataclass(frozen=True)
class MartSpec:
    name: str
    build: Callable[[dict], DataFrame]
    deps: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    tables: tuple[str, ...] = field(default=())


def mart_specs(as_of=AS_OF, day=DEFAULT_DAY) -> list[MartSpec]:
    """Every mart with its inputs, in a valid build order."""
    ev = ("web_events",)
    return [
        MartSpec("daily_kpi", lambda t: web.daily_kpi(t["web_events"]), (), ("event_date",),
                 ("source", "medium"), ev),
        MartSpec("funnel_dropoff", lambda t: web.funnel_dropoff(t["web_events"]), (),
                 ("event_date",), (), ev),
        MartSpec("cohort_retention", lambda t: web.cohort_retention(t["web_events"]), (), (), (), ev),
        MartSpec("multi_touch_attribution", lambda t: web.multi_touch_attribution(t["web_events"]),
                 (), ("event_date",), (), ev),
        MartSpec("rfm_segments", lambda t: web.rfm_segments(t["web_events"]), (), (), (), ev),
        MartSpec("new_vs_returning", lambda t: web.new_vs_returning(t["web_events"]), (),
                 ("event_date",), (), ev),
        MartSpec("time_heatmap", lambda t: web.time_heatmap(t["web_events"]), (), (), (), ev),
        MartSpec("engagement_tiers", lambda t: web.engagement_tiers(t["web_events"], day), (),
                 ("event_date",), (), ev),
        MartSpec("referral_channels", lambda t: web.referral_channels(t["web_events"], day), (),
                 ("event_date",), (), ev),
        MartSpec("demographics", lambda t: web.demographics(t["web_events"], as_of), (),
                 ("event_date",), (), ev),
        MartSpec("interest_affinity", lambda t: web.interest_affinity(t["web_events"], as_of), (),
                 ("event_date",), (), ev),
        MartSpec("channel_sessions", lambda t: web.channel_sessions(t["web_events"], as_of), (),
                 ("event_date",), (), ev),
        MartSpec("landing_performance", lambda t: web.landing_performance(t["web_events"], as_of),
                 (), ("event_date",), (), ev),
        MartSpec("channel_spend", lambda t: social.channel_spend(
            t["channel_sessions"], t["ad_spend"], t["campaign_map"], as_of),
            ("channel_sessions",), ("event_date",), (), ("ad_spend", "campaign_map")),
        MartSpec("creative_performance", lambda t: social.creative_performance(
            t["ad_insights"], t["web_events"], as_of), (), ("event_date",), (),
            ("ad_insights", "web_events")),
        MartSpec("creative_appeal", lambda t: social.creative_appeal(
            t["creatives"], t["creative_performance"], t["lexicon"], as_of),
            ("creative_performance",), ("event_date",), (), ("creatives", "lexicon")),
        MartSpec("creative_fatigue", lambda t: social.creative_fatigue(
            t["creative_performance"], as_of), ("creative_performance",), (), (), ()),
        MartSpec("creative_demographics", lambda t: social.creative_demographics(
            t["ad_insight_breakdowns"]), (), ("event_date",), (), ("ad_insight_breakdowns",)),
        MartSpec("creative_placement", lambda t: social.creative_placement(
            t["ad_insight_breakdowns"]), (), ("event_date",), (), ("ad_insight_breakdowns",)),
        MartSpec("creative_region", lambda t: social.creative_region(
            t["ad_insight_breakdowns"]), (), ("event_date",), (), ("ad_insight_breakdowns",)),
        MartSpec("competitor_winners", lambda t: market.competitor_winners(
            market.normalize_competitor_ads(t["library_ads"], as_of), t["lexicon"]), (), (), (),
            ("library_ads", "lexicon")),
        MartSpec("market_winners", lambda t: market.market_winners(
            market.merge_discovered_ads(t["library_ads"], as_of), t["lexicon"], as_of), (), (), (),
            ("library_ads", "lexicon")),
        MartSpec("appeal_gap", lambda t: market.appeal_gap(
            market.own_tagged_performance(t["creative_performance"],
                                          social.tagged_creatives(t["creatives"], t["lexicon"]),
                                          as_of),
            t["market_winners"], as_of), ("creative_performance", "market_winners"), (), (),
            ("creatives", "lexicon")),
        MartSpec("search_performance", lambda t: search.search_performance(
            t["search_ads"], t["channel_sessions"], as_of), ("channel_sessions",),
            ("event_date",), ("brand",), ("search_ads",)),
        MartSpec("brand_summary", lambda t: search.brand_summary(t["search_ads"], as_of), (),
                 ("event_date",), (), ("search_ads",)),
        MartSpec("keyword_grades", lambda t: search.keyword_grades(t["search_ads"], as_of), (),
                 (), (), ("search_ads",)),
        MartSpec("daily_comparison", lambda t: search.daily_comparison(t["search_ads"]), (), (),
                 (), ("search_ads",)),
        MartSpec("campaign_type_trend", lambda t: search.campaign_type_trend(t["search_ads"]), (),
                 (), (), ("search_ads",)),
        MartSpec("keyword_trend", lambda t: search.keyword_trend(t["search_ads"], as_of), (), (),
                 (), ("search_ads",)),
        MartSpec("weekly_insights", lambda t: search.weekly_insights(t["search_ads"]), (), (), (),
                 ("search_ads",)),
    ]


def _closure(specs: dict[str, MartSpec], wanted: Iterable[str]) -> set[str]:
    out, todo = set(), list(wanted)
    while todo:
        name = todo.pop()
        if name in out:
            continue
        out.add(name)
        todo.extend(specs[name].deps)
    return out


def refresh_marts(spark: SparkSession, data_dir: str, out_root: str, only=None, skip=(),
                  as_of=AS_OF, day=DEFAULT_DAY, parallel: int = 4) -> DataFrame:
    """Rebuild the chosen marts (``only``, with the marts they need; all
    by default, minus ``skip``) under ``out_root``; returns one status row
    per mart: ok, failed (with the error) or skipped (with the reason).

    Marts whose inputs are ready are submitted as concurrent Spark jobs
    (``parallel`` at a time), so small marts fill the cores that one mart
    leaves idle; a mart starts only after every mart it reads is written.
    """
    specs = mart_specs(as_of, day)
    by_name = {s.name: s for s in specs}
    chosen = _closure(by_name, only) if only else set(by_name)
    chosen -= set(skip)
    tables: dict[str, DataFrame] = {}
    status: dict[str, str] = {}
    rows = []
    missing: set[str] = set()
    root = out_root.rstrip("/")
    if any("web_events" in by_name[n].tables for n in chosen):
        # Flatten the nested export once; every web mart then reads flat,
        # pruned columns of the staging table instead of decoding the bags.
        start = time.time()
        staging = f"{root}/flat_events"
        try:
            sinks.write_mart(web.flatten(read_table(folder_session(spark), data_dir, "web_events")), staging,
                             partition_by=["shard_date"], spread=True)
            tables["web_events"] = spark.read.parquet(staging)
            rows.append(("flat_events", "ok", None, time.time() - start, staging))
        except Exception as exc:  # marts that don't read events still run
            missing.add("web_events")
            rows.append(("flat_events", "failed", f"{type(exc).__name__}: {exc}", time.time() - start, None))

    def build(spec: MartSpec, inputs: dict) -> tuple[DataFrame, float]:
        start = time.time()
        for name in spec.tables:
            if name not in inputs:
                inputs[name] = read_table(spark, data_dir, name)
        path = f"{root}/{spec.name}"
        sinks.write_mart(spec.build(inputs), path, spec.partition_by, spec.cluster_by)
        return spark.read.parquet(path), time.time() - start

    pending = [s for s in specs if s.name in chosen]
    running: dict = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        while pending or running:
            for spec in list(pending):
                bad = [d for d in spec.deps
                       if d not in chosen or status.get(d) in ("failed", "skipped")]
                bad += [t for t in spec.tables if t in missing]
                if bad:
                    pending.remove(spec)
                    status[spec.name] = "skipped"
                    rows.append((spec.name, "skipped", f"needs {', '.join(bad)}", 0.0, None))
                elif all(status.get(d) == "ok" for d in spec.deps):
                    pending.remove(spec)
                    inputs = {n: tables[n] for n in (*spec.deps, *spec.tables) if n in tables}
                    running[pool.submit(build, spec, inputs)] = (spec, time.time())
            if not running:
                continue
            done, _ = wait(list(running), return_when=FIRST_COMPLETED)
            for fut in done:
                spec, started = running.pop(fut)
                try:
                    tables[spec.name], seconds = fut.result()
                    status[spec.name] = "ok"
                    rows.append((spec.name, "ok", None, seconds, f"{root}/{spec.name}"))
                except Exception as exc:  # a failed mart is reported, the rest still run
                    status[spec.name] = "failed"
                    rows.append((spec.name, "failed", f"{type(exc).__name__}: {exc}",
                                 time.time() - started, None))
    return spark.createDataFrame(
        rows, "mart string, status string, error string, seconds double, path string")


def weekly_model_refresh(spark: SparkSession, data_dir: str, out_root: str, as_of=AS_OF,
                         day=DEFAULT_DAY) -> DataFrame:
    """Retrain and rescore the anomaly, clustering and propensity models,
    storing each fitted model and its scored table under ``out_root``."""
    root = out_root.rstrip("/")
    events = read_table(spark, data_dir, "web_events")
    rows = []

    def step(name, fn):
        start = time.time()
        try:
            fn()
            rows.append((name, "ok", None, time.time() - start))
        except Exception as exc:  # one model failing does not stop the others
            rows.append((name, "failed", f"{type(exc).__name__}: {exc}", time.time() - start))

    def anomalies():
        scored, model = revenue.revenue_anomalies(events)
        sinks.write_mart(model, f"{root}/revenue_anomaly_model")
        sinks.write_mart(scored, f"{root}/revenue_anomalies")

    def clusters():
        feats = models.buyer_features(events, as_of)
        model = models.fit_user_clusters(feats)
        sinks.save_model(model, f"{root}/user_cluster_model")
        sinks.write_mart(models.assign_user_clusters(feats, model), f"{root}/user_clusters")

    def propensity():
        scored, model = models.purchase_propensity(events, day)
        sinks.save_model(model, f"{root}/purchase_propensity_model")
        sinks.write_mart(scored, f"{root}/purchase_propensity")

    step("revenue_anomalies", anomalies)
    step("user_clusters", clusters)
    step("purchase_propensity", propensity)
    return spark.createDataFrame(rows, "model string, status string, error string, seconds double")
