"""One job per mart or report: read the tables of a data directory and
build the result.

Each job takes ``(spark, data_dir)`` plus the mart's parameters with their
business defaults, and returns a DataFrame.  Jobs whose purpose is a write
(loads, exports, refreshes, the stream) perform that write — under ``out``
when given, else in a fresh folder under the session's shared folder — and
return the written table read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.config import AS_OF, DEFAULT_DAY
from vitrine.operators import (
    channels,
    experiments,
    ingest,
    market,
    models,
    navigation,
    reports_search,
    reports_social,
    reports_web,
    revenue,
    search,
    social,
    web,
)
from vitrine.plans import exports, refresh
from vitrine.session import folder_session, run_folder
from vitrine.sources import sinks
from vitrine.sources.tables import read_table, table_path
from vitrine.streaming import live_kpi


log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _events(spark, data_dir):
    return _t(spark, data_dir, "web_events")


def _target(spark: SparkSession, out: str | None, name: str) -> str:
    return out or f"{run_folder(spark, name)}/{name}"


def _written(mart: DataFrame, name: str, out: str | None, partition_by: Sequence[str] = (),
             cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write a mart and return the written table, so that its readers do not build it again."""
    path = _target(mart.sparkSession, out, name)
    sinks.write_mart(mart, path, partition_by, cluster_by)
    return mart.sparkSession.read.schema(mart.schema).parquet(path).select(*mart.columns)


def _report(audit: DataFrame, path: str) -> None:
    """Store a small audit beside the table it describes, and log it."""
    sinks.export_json(audit, f"{path}_audit.json", audit.columns)
    for row in audit.sparkSession.read.schema(audit.schema).json(f"{path}_audit.json").toLocalIterator():
        log.info("%s: %s", path, row.asDict())


# Web behaviour marts --------------------------------------------------------

def flatten_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the flattened staging table, partitioned by local date, and
    return it read back."""
    path = _target(spark, out, "flat_events")
    sinks.write_mart(web.flatten_events(_events(folder_session(spark), data_dir)), path,
                     partition_by=["local_date"], spread=True)
    return spark.read.parquet(path).select(*web.FLAT_COLUMNS)


def daily_kpi(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _written(web.daily_kpi(_events(spark, data_dir)), "daily_kpi", out, ["event_date"], ["source", "medium"])


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.funnel_dropoff(_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.cohort_retention(_events(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str,
                            lookback_days: int = 30) -> DataFrame:
    return web.multi_touch_attribution(_events(spark, data_dir), lookback_days)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.rfm_segments(_events(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.new_vs_returning(_events(spark, data_dir))


def time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.time_heatmap(_events(spark, data_dir))


def engagement_tiers(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return web.engagement_tiers(_events(spark, data_dir), day)


def referral_channels(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return web.referral_channels(_events(spark, data_dir), day)


def demographics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return web.demographics(_events(spark, data_dir), as_of)


def interest_affinity(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return web.interest_affinity(_events(spark, data_dir), as_of)


def channel_sessions(spark: SparkSession, data_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    return _written(web.channel_sessions(_events(spark, data_dir), as_of), "channel_sessions", out, ["event_date"])


def conversion_paths(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    return channels.conversion_paths(_events(spark, data_dir), lookback_days)


def landing_performance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return web.landing_performance(_events(spark, data_dir), as_of)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return navigation.page_flow(_events(spark, data_dir))


def event_quality_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the audit of the export per day shard, with rows of no usable date kept in a
    quarantine table beside it."""
    root = out or run_folder(spark, "event_quality_audit")
    events = _events(spark, data_dir)
    sinks.write_mart(navigation.unusable_dates(events), f"{root}/quarantined_events")
    return _written(navigation.event_quality_audit(events), "audit", f"{root}/event_quality_audit")


# Web reports ----------------------------------------------------------------

def kpi_rollup(spark: SparkSession, data_dir: str, start="2026-10-02",
               end="2026-10-31") -> DataFrame:
    return reports_web.kpi_rollup(daily_kpi(spark, data_dir), start, end)


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_web.compare_periods(daily_kpi(spark, data_dir))


def period_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_web.period_overlay(daily_kpi(spark, data_dir))


def export_kpi_report(spark: SparkSession, data_dir: str, as_of=AS_OF,
                      out: str | None = None) -> DataFrame:
    """Write the trailing 90-day KPI extract as JSON text and return it."""
    report = reports_web.as_report_text(
        reports_web.daily_kpi_report(daily_kpi(spark, data_dir), as_of))
    path = _target(spark, out, "daily_kpi_report.json")
    sinks.export_json(report, path, ["event_date"])
    return spark.read.schema(report.schema).json(path).orderBy("event_date")


def funnel_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_web.funnel_diagnosis(funnel_dropoff(spark, data_dir))


def segment_contrast(spark: SparkSession, data_dir: str, start="2026-10-25",
                     end="2026-10-31") -> DataFrame:
    return reports_web.segment_contrast(new_vs_returning(spark, data_dir), start, end)


def heatmap_peaks(spark: SparkSession, data_dir: str, metric: str = "sessions") -> DataFrame:
    return reports_web.heatmap_peaks(time_heatmap(spark, data_dir), metric)


def demographic_crosstab(spark: SparkSession, data_dir: str, metric: str = "users") -> DataFrame:
    return reports_web.demographic_crosstab(demographics(spark, data_dir), metric)


def interest_ranking(spark: SparkSession, data_dir: str, metric: str = "users") -> DataFrame:
    return reports_web.interest_ranking(interest_affinity(spark, data_dir), metric)


def landing_scorecard(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30,
                      min_sessions: int = 1) -> DataFrame:
    return reports_web.landing_scorecard(landing_performance(spark, data_dir, as_of), as_of,
                                         days, min_sessions)


# Paid-social marts ----------------------------------------------------------

def channel_spend(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return social.channel_spend(channel_sessions(spark, data_dir, as_of),
                                _t(spark, data_dir, "ad_spend"),
                                _t(spark, data_dir, "campaign_map"), as_of)


def channel_comparison(spark: SparkSession, data_dir: str, start=None, end=None, shift: int = 7,
                       as_of=AS_OF) -> DataFrame:
    return channels.channel_comparison(channel_spend(spark, data_dir, as_of), start, end, shift, as_of)


def creative_performance(spark: SparkSession, data_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    return _written(social.creative_performance(_t(spark, data_dir, "ad_insights"), _events(spark, data_dir), as_of),
                    "creative_performance", out, ["event_date"])


def creative_ab_tests(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return experiments.creative_ab_tests(creative_performance(spark, data_dir, as_of))


def creative_appeal(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return social.creative_appeal(_t(spark, data_dir, "creatives"),
                                  creative_performance(spark, data_dir, as_of),
                                  _t(spark, data_dir, "lexicon"), as_of)


def creative_fatigue(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return social.creative_fatigue(creative_performance(spark, data_dir, as_of), as_of)


def creative_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.creative_demographics(_t(spark, data_dir, "ad_insight_breakdowns"))


def creative_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.creative_placement(_t(spark, data_dir, "ad_insight_breakdowns"))


def creative_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.creative_region(_t(spark, data_dir, "ad_insight_breakdowns"))


# Paid-social reports --------------------------------------------------------

def ad_period_rollup(spark: SparkSession, data_dir: str, start=None, end=None,
                     as_of=AS_OF) -> DataFrame:
    return reports_social.ad_period_rollup(creative_performance(spark, data_dir, as_of),
                                           start, end, as_of)


def ad_verdicts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.ad_verdicts(creative_performance(spark, data_dir, as_of), as_of)


def adset_findings(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.adset_findings(creative_performance(spark, data_dir, as_of), as_of)


def creative_leaderboard(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 24) -> DataFrame:
    return reports_social.creative_leaderboard(creative_performance(spark, data_dir, as_of),
                                               _t(spark, data_dir, "creatives"), as_of, n)


def appeal_scorecard(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.appeal_scorecard(creative_appeal(spark, data_dir, as_of), as_of=as_of)


def appeal_by_format(spark: SparkSession, data_dir: str, start=None, end=None, as_of=AS_OF) -> DataFrame:
    return reports_social.appeal_by_format(creative_appeal(spark, data_dir, as_of), start, end, as_of)


def fatigue_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.fatigue_summary(creative_fatigue(spark, data_dir, as_of))


def fatigue_grade_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.fatigue_grade_summary(creative_fatigue(spark, data_dir, as_of))


def fatigue_score_histogram(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.fatigue_score_histogram(creative_fatigue(spark, data_dir, as_of))


def fatigue_decliners(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.fatigue_decliners(creative_fatigue(spark, data_dir, as_of))


def best_segments(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.best_segments(creative_demographics(spark, data_dir),
                                        creative_placement(spark, data_dir), as_of)


def reallocate_budget(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.reallocate_budget(creative_placement(spark, data_dir), as_of)


def audience_proposals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.audience_proposals(creative_demographics(spark, data_dir), as_of)


def ad_overview(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_social.ad_overview(creative_performance(spark, data_dir, as_of),
                                      _t(spark, data_dir, "creatives"), as_of)


def action_feed(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    perf = creative_performance(spark, data_dir, as_of)
    return reports_social.action_feed(
        creative_placement(spark, data_dir), creative_demographics(spark, data_dir),
        social.creative_fatigue(perf, as_of),
        social.creative_appeal(_t(spark, data_dir, "creatives"), perf,
                               _t(spark, data_dir, "lexicon"), as_of),
        perf, _t(spark, data_dir, "creatives"), as_of)


# Market ----------------------------------------------------------------------

def load_competitor_ads(spark: SparkSession, data_dir: str, now=AS_OF,
                        out: str | None = None) -> DataFrame:
    """Replace the competitor ad table and return it."""
    df = market.normalize_competitor_ads(_t(spark, data_dir, "library_ads"), now)
    path = _target(spark, out, "competitor_ads")
    sinks.write_mart(df, path)
    return spark.read.parquet(path)


def discover_market_ads(spark: SparkSession, data_dir: str, now=AS_OF,
                        out: str | None = None) -> DataFrame:
    """Replace the discovered (market) ad table and return it."""
    df = market.merge_discovered_ads(_t(spark, data_dir, "library_ads"), now)
    path = _target(spark, out, "discovered_ads")
    sinks.write_mart(df, path)
    return spark.read.parquet(path)


def _market_ads(spark, data_dir, now=AS_OF):
    return market.merge_discovered_ads(_t(spark, data_dir, "library_ads"), now)


def competitor_winners(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    return market.competitor_winners(
        market.normalize_competitor_ads(_t(spark, data_dir, "library_ads"), now),
        _t(spark, data_dir, "lexicon"))


def market_winners(spark: SparkSession, data_dir: str, now=AS_OF) -> DataFrame:
    return market.market_winners(_market_ads(spark, data_dir, now),
                                 _t(spark, data_dir, "lexicon"), now)


def appeal_gap(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    perf = creative_performance(spark, data_dir, as_of)
    tagged = social.tagged_creatives(_t(spark, data_dir, "creatives"),
                                     _t(spark, data_dir, "lexicon"))
    own = market.own_tagged_performance(perf, tagged, as_of)
    return market.appeal_gap(own, market_winners(spark, data_dir, as_of), as_of)


def market_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_grade_counts(market_winners(spark, data_dir))


def winner_tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.winner_tag_ranking(market_winners(spark, data_dir))


def gap_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.gap_opportunities(appeal_gap(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_summary(market_winners(spark, data_dir), appeal_gap(spark, data_dir))


def search_catalog(spark: SparkSession, data_dir: str, grade: str | None = None,
                   platform_strategy: str | None = None, text: str = "",
                   limit: int = 100) -> DataFrame:
    return market.search_catalog(market_winners(spark, data_dir), grade, platform_strategy,
                                 text, limit)


def discovery_keywords(spark: SparkSession, data_dir: str,
                       rules: Sequence[tuple[str, Sequence[str]]] = (), n: int = 8,
                       as_of=AS_OF) -> DataFrame:
    seeds = market.seed_keywords(_t(spark, data_dir, "library_ads"))
    return market.discovery_keywords(creative_appeal(spark, data_dir, as_of), seeds, rules, n,
                                     as_of)


def asset_worklist(spark: SparkSession, data_dir: str,
                   stored: dict[str, Sequence[str]] | None = None) -> DataFrame:
    return market.asset_worklist(_t(spark, data_dir, "creatives"),
                                 market_winners(spark, data_dir), stored)


# Ingest ------------------------------------------------------------------------

def load_ad_spend(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the landed spend batch into ad_spend by (date, platform, ad).

    The first load writes the whole table to ``out``; later ones rewrite only the dates of
    their batch there.  An empty batch writes nothing."""
    batch = ingest.normalize_ad_spend(_t(spark, data_dir, "ad_payloads"))
    target = _t(spark, data_dir, "ad_spend")
    if batch.isEmpty():
        loaded = spark.read.parquet(out) if out and sinks.path_exists(spark, out) else target
        return loaded.select(*ingest.SPEND_COLUMNS).distinct()
    keys = ["event_date", "platform", "ad_id"]
    path = _target(spark, out, "ad_spend")
    if sinks.path_exists(spark, path):
        sinks.merge_dates(spark, path, batch, keys)
    else:
        sinks.write_mart(sinks.merge_by_key(target, batch, keys), path, partition_by=["event_date"])
    return spark.read.parquet(path).select(*ingest.SPEND_COLUMNS)


def load_ad_insights(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Truncate and load the insight table from landed pages; an empty
    batch keeps the old table."""
    batch = ingest.normalize_ad_insights(_t(spark, data_dir, "ad_payloads"))
    path = _target(spark, out, "ad_insights")
    if not sinks.replace_snapshot(batch, path, partition_by=["event_date"]):
        if not sinks.path_exists(spark, path):
            return _t(spark, data_dir, "ad_insights").select(*ingest.INSIGHT_COLUMNS)
    return spark.read.parquet(path).select(*ingest.INSIGHT_COLUMNS)


def load_insight_breakdowns(payloads: DataFrame, creatives: DataFrame, path: str) -> DataFrame:
    """Replace the breakdown table at ``path`` by the landed pages' rows; an empty batch keeps
    the old table."""
    spark = payloads.sparkSession
    batch = ingest.normalize_insight_breakdowns(payloads, creatives)
    if not sinks.replace_snapshot(batch, path, partition_by=["event_date"]) and not sinks.path_exists(spark, path):
        return batch
    return spark.read.schema(batch.schema).parquet(path).select(*ingest.BREAKDOWN_COLUMNS)


def reconcile_spend(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write spend differences per day and ad, with a report of each day's ads and totals."""
    rows = channels.reconcile_spend(_t(spark, data_dir, "ad_spend"), _t(spark, data_dir, "ad_insights"))
    path = _target(spark, out, "spend_differences")
    written = _written(rows, "spend_differences", path)
    sinks.export_json(channels.reconciliation_by_day(written), f"{path}_by_day.json", ["event_date"])
    return written


def load_creatives(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replace the creative snapshot unless the batch is empty, and report how many rows have
    each text field."""
    batch = ingest.extract_creatives(_t(spark, data_dir, "ad_payloads"))
    path = _target(spark, out, "creatives")
    if sinks.replace_snapshot(batch, path):
        loaded = spark.read.parquet(path).select(*ingest.CREATIVE_COLUMNS)
        _report(ingest.creative_fill_audit(loaded), path)
        return loaded
    return _t(spark, data_dir, "creatives").select(*ingest.CREATIVE_COLUMNS).distinct()


def creative_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.creative_fill_audit(_t(spark, data_dir, "creatives"))


def load_search_ads(spark: SparkSession, data_dir: str, as_of=AS_OF, retention_days: int = 180,
                    out: str | None = None) -> DataFrame:
    """Apply landed re-fetches by brand and date range, expire old rows, write the table and
    report its totals per brand."""
    target = _t(spark, data_dir, "search_ads")
    batches = _t(spark, data_dir, "search_batches")
    applied = sinks.replace_ranges(target, batches, "event_date", "brand", "fetched_at")
    kept = sinks.apply_retention(applied, as_of, retention_days)
    path = _target(spark, out, "search_ads")
    sinks.write_mart(kept, path, partition_by=["event_date"], cluster_by=["brand"])
    loaded = spark.read.parquet(path).select(*ingest.SEARCH_COLUMNS)
    _report(search.loaded_by_brand(loaded), path)
    return loaded


def normalize_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-day and keyword-period rows of every landed search-ad fetch."""
    return ingest.normalize_search_stats(_t(spark, data_dir, "search_payloads"))


def shopping_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rows from the search terms that shopping ads were shown for."""
    return ingest.normalize_shopping_terms(_t(spark, data_dir, "search_payloads"))


def search_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_load_audit(_t(spark, data_dir, "search_batches"))


# Search marts ------------------------------------------------------------------

def search_performance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return search.search_performance(_t(spark, data_dir, "search_ads"),
                                     channel_sessions(spark, data_dir, as_of), as_of)


def brand_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return search.brand_summary(_t(spark, data_dir, "search_ads"), as_of)


def keyword_grades(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return search.keyword_grades(_t(spark, data_dir, "search_ads"), as_of)


def daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.daily_comparison(_t(spark, data_dir, "search_ads"))


def campaign_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.campaign_type_trend(_t(spark, data_dir, "search_ads"))


def keyword_trend(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return search.keyword_trend(_t(spark, data_dir, "search_ads"), as_of)


def weekly_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.weekly_insights(_t(spark, data_dir, "search_ads"))


# Search reports ----------------------------------------------------------------

def campaign_rollup(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_search.campaign_rollup(search_performance(spark, data_dir, as_of))


def campaign_leaderboards(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_search.campaign_leaderboards(campaign_rollup(spark, data_dir, as_of))


def diagnose_campaigns(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_search.diagnose_campaigns(search_performance(spark, data_dir, as_of),
                                             keyword_grades(spark, data_dir, as_of))


def compare_campaigns(spark: SparkSession, data_dir: str, pairs=None, as_of=AS_OF) -> DataFrame:
    return reports_search.compare_campaigns(campaign_rollup(spark, data_dir, as_of), pairs)


def keyword_segments(spark: SparkSession, data_dir: str, n: int = 15, as_of=AS_OF) -> DataFrame:
    return reports_search.keyword_segments(keyword_grades(spark, data_dir, as_of), n)


def keyword_reallocation(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_search.keyword_reallocation(keyword_grades(spark, data_dir, as_of))


def search_action_plan(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    perf = search_performance(spark, data_dir, as_of)
    kw = keyword_grades(spark, data_dir, as_of)
    return reports_search.search_action_plan(perf, kw, daily_comparison(spark, data_dir),
                                             reports_search.diagnose_campaigns(perf, kw))


def search_risks(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_search.search_risks(search_performance(spark, data_dir, as_of),
                                       keyword_grades(spark, data_dir, as_of),
                                       daily_comparison(spark, data_dir))


def weekly_digest(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports_search.weekly_digest(daily_comparison(spark, data_dir),
                                        search_performance(spark, data_dir, as_of),
                                        keyword_grades(spark, data_dir, as_of))


def weekday_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_search.weekday_efficiency(daily_comparison(spark, data_dir))


def keyword_movers(spark: SparkSession, data_dir: str, n: int = 10, as_of=AS_OF) -> DataFrame:
    return reports_search.keyword_movers(keyword_trend(spark, data_dir, as_of),
                                         search_performance(spark, data_dir, as_of), n)


# Models ------------------------------------------------------------------------

def revenue_anomalies(spark: SparkSession, data_dir: str, threshold: float = 0.95,
                      out: str | None = None) -> DataFrame:
    """Fit the daily revenue model, store it beside the scored table and
    return the scored days."""
    scored, model = revenue.revenue_anomalies(_events(spark, data_dir), threshold)
    root = out or run_folder(spark, "revenue_anomalies")
    sinks.write_mart(model, f"{root}/revenue_anomaly_model")
    sinks.write_mart(scored, f"{root}/revenue_anomalies")
    return spark.read.parquet(f"{root}/revenue_anomalies")


def revenue_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 28,
                     holidays: Collection[str] = revenue.HOLIDAYS, out: str | None = None) -> DataFrame:
    """Fit one revenue model per channel, store the models beside the forecast table and
    return the forecast."""
    root = out or run_folder(spark, "revenue_forecast")
    history = _written(revenue.channel_revenue(_events(spark, data_dir), as_of), "history", f"{root}/channel_revenue")
    model = _written(revenue.fit_revenue_model(history, by=["channel"], holidays=holidays), "model",
                     f"{root}/revenue_forecast_model")
    return _written(revenue.revenue_forecast(history, model, as_of, days, holidays), "forecast", f"{root}/revenue_forecast")


def user_clusters(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 4, seed: int = 42,
                  out: str | None = None) -> DataFrame:
    """Fit k-means on standardised buyer RFM, store the model and return
    the assignment table."""
    feats = models.buyer_features(_events(spark, data_dir), as_of)
    model = models.fit_user_clusters(feats, k, seed)
    root = out or run_folder(spark, "user_clusters")
    sinks.save_model(model, f"{root}/user_cluster_model")
    sinks.write_mart(models.assign_user_clusters(feats, model), f"{root}/user_clusters")
    return spark.read.parquet(f"{root}/user_clusters")


def purchase_propensity(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                        out: str | None = None) -> DataFrame:
    """Train the class-balanced purchase model, store it and return the
    scores of the day's sessions without a purchase."""
    scored, model = models.purchase_propensity(_events(spark, data_dir), day)
    root = out or run_folder(spark, "purchase_propensity")
    sinks.save_model(model, f"{root}/purchase_propensity_model")
    sinks.write_mart(scored, f"{root}/purchase_propensity")
    return spark.read.parquet(f"{root}/purchase_propensity")


def weekly_model_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         as_of=AS_OF, day=DEFAULT_DAY) -> DataFrame:
    return refresh.weekly_model_refresh(spark, data_dir,
                                        out_root or run_folder(spark, "models"), as_of, day)


# Plans and streams -------------------------------------------------------------

def refresh_marts(spark: SparkSession, data_dir: str, out_root: str | None = None,
                  only: Sequence[str] | None = None, skip: Sequence[str] = (),
                  as_of=AS_OF) -> DataFrame:
    return refresh.refresh_marts(spark, data_dir, out_root or run_folder(spark, "marts"),
                                 only, skip, as_of)


def export_reports(spark: SparkSession, data_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write every dashboard report as JSON under ``out`` and list what was written."""
    folder = out or run_folder(spark, "reports")
    events = _events(spark, data_dir)
    start, last = (dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days) for days in (90, 1))
    recent = lambda days, build: lambda: sinks.apply_retention(build(), as_of, days)
    reports = {
        "daily_kpi": lambda: reports_web.as_report_text(reports_web.daily_kpi_report(daily_kpi(spark, data_dir), as_of)),
        "funnel_dropoff": recent(90, lambda: web.funnel_dropoff(events)),
        "cohort_retention": lambda: web.cohort_retention(events),
        "multi_touch_attribution": lambda: web.multi_touch_attribution(events),
        "rfm_segments": lambda: web.rfm_segments(events),
        "new_vs_returning": recent(90, lambda: web.new_vs_returning(events)),
        "time_heatmap": lambda: web.time_heatmap(events),
        "engagement_tiers": recent(90, lambda: web.engagement_tiers(events, start, last)),
        "referral_channels": recent(90, lambda: web.referral_channels(events, start, last)),
        "demographics": recent(30, lambda: web.demographics(events, as_of)),
        "interest_affinity": recent(30, lambda: web.interest_affinity(events, as_of)),
        "channel_sessions": recent(30, lambda: web.channel_sessions(events, as_of)),
        "channel_spend": recent(90, lambda: channel_spend(spark, data_dir, as_of)),
        "creative_appeal": recent(60, lambda: creative_appeal(spark, data_dir, as_of)),
    }
    return exports.export_reports(spark, reports, folder)


def live_kpi_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live KPI stream over the event export until it has caught
    up (available-now trigger) and return the current results."""
    root = out or run_folder(spark, "live_kpis")
    path = table_path(data_dir, "web_events")
    schema = spark.read.parquet(path).schema
    folder, glob = path, None
    if not sinks.is_folder(spark, path):
        folder, glob = path.rsplit("/", 1)
    query = live_kpi.start_live_kpis(spark, folder, schema, f"{root}/store", f"{root}/results",
                                     f"{root}/checkpoint", file_glob=glob,
                                     max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return live_kpi.read_results(spark, f"{root}/results")
