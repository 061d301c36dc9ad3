"""Search-ad marts: campaign and keyword performance, brand totals,
keyword grades, daily and weekly comparisons and trends.

The stored table mixes campaign-day rows and keyword rows that total a
whole fetch period.  Account and campaign sums use ``grain = 'campaign'``
rows only, so keyword totals are never counted twice; entity counts use
every row.  Lags and moving means count rows, not calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import AS_OF
from vitrine.functions import chg_pct, first_match, pct, safe_div

_TEXT_KEYS = ("adgroup_id", "adgroup_name", "keyword_id", "keyword", "keyword_status")


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _since(df: DataFrame, as_of, days: int, upto: bool = False) -> DataFrame:
    as_of = _d(as_of)
    out = df.filter(F.col("event_date") >= F.lit(as_of - dt.timedelta(days=days)))
    if upto:
        out = out.filter(F.col("event_date") <= F.lit(as_of))
    return out


def campaign_rows(search_ads: DataFrame) -> DataFrame:
    return search_ads.filter(F.col("grain") == "campaign")


# N1 ------------------------------------------------------------------------

def performance_grade(roas: Column, cost: Column) -> Column:
    return first_match([(roas >= 5, "WINNER"), (roas >= 2, "HEALTHY"), (roas >= 1, "BREAKEVEN"),
                        (cost > 0, "LOSS")], "NO_SPEND")


def search_performance(search_ads: DataFrame, channel_mart: DataFrame, as_of=AS_OF) -> DataFrame:
    """Campaign and keyword rows for 90 days beside their campaign's site
    results, with a ROAS grade (site values repeat on keyword rows)."""
    rows = _since(search_ads, as_of, 90).select(
        "event_date", "brand", "customer_id", "campaign_id", "campaign_name", "campaign_type",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _TEXT_KEYS],
        "bid_amt", "grain", "impressions", "clicks", "cost_krw", "conversions",
        "conversion_value", "avg_rank")
    keys = ["event_date", "brand", "customer_id", "campaign_id", "campaign_name",
            "campaign_type", *_TEXT_KEYS, "bid_amt", "grain"]
    agg = rows.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost_krw").alias("cost_krw"), F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("revenue"), F.avg("avg_rank").alias("avg_rank"))
    site = (channel_mart.filter((F.col("source") == "naver")
                                & F.col("medium").isin("cpc", "paid", "search"))
            .groupBy(F.col("event_date").alias("_d"), F.col("campaign").alias("_c")).agg(
                F.sum("sessions").alias("ga_sessions"), F.sum("purchases").alias("ga_purchases"),
                F.sum("revenue").alias("ga_revenue")))
    j = agg.join(site, (F.col("event_date") == F.col("_d"))
                 & (F.lower(F.col("campaign_name")) == F.col("_c")), "left").drop("_d", "_c")
    return j.select(
        *keys, "impressions", "clicks", "cost_krw", "conversions", "revenue", "avg_rank",
        "ga_sessions", "ga_purchases", "ga_revenue",
        pct("clicks", "impressions").alias("ctr_pct"),
        safe_div("cost_krw", "clicks").alias("cpc_krw"),
        safe_div("cost_krw", "conversions").alias("cpa_krw"),
        safe_div("revenue", "cost_krw").alias("roas"),
        safe_div("ga_revenue", "cost_krw").alias("ga_roas"),
        pct("ga_purchases", "ga_sessions").alias("ga_session_cvr_pct"),
        performance_grade(safe_div("revenue", "cost_krw"), F.col("cost_krw"))
        .alias("performance_grade"))


# N2 ------------------------------------------------------------------------

def brand_summary(search_ads: DataFrame, as_of=AS_OF) -> DataFrame:
    """Daily totals and entity counts per brand and campaign type (90 days)."""
    rows = _since(search_ads, as_of, 90, upto=True)
    camp = F.col("grain") == "campaign"

    def csum(c, kind):
        return F.coalesce(F.sum(F.when(camp, F.col(c))), F.lit(0)).cast(kind)

    agg = rows.groupBy("event_date", "brand", "campaign_type").agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct("adgroup_id").alias("adgroups"),
        F.count_distinct("keyword_id").alias("keywords"),
        csum("impressions", "long").alias("impressions"), csum("clicks", "long").alias("clicks"),
        csum("cost_krw", "double").alias("cost_krw"),
        csum("conversions", "long").alias("conversions"),
        csum("conversion_value", "double").alias("revenue"))
    return agg.withColumns({
        "ctr_pct": pct("clicks", "impressions"),
        "cpc_krw": safe_div("cost_krw", "clicks"),
        "cpa_krw": safe_div("cost_krw", "conversions"),
        "roas": safe_div("revenue", "cost_krw"),
    })


# N3 ------------------------------------------------------------------------

def keyword_grades(search_ads: DataFrame, as_of=AS_OF) -> DataFrame:
    """Thirty-day totals per keyword text within its ad group, with a grade
    and a recommended bid action."""
    rows = _since(search_ads, as_of, 30).filter(
        F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    keys = ["brand", "campaign_type", "campaign_name", "adgroup_name", "keyword"]
    agg = rows.groupBy(*keys).agg(
        F.min(F.when(F.col("keyword_id") != "", F.col("keyword_id"))).alias("keyword_id"),
        F.sum("impressions").alias("impressions_30d"), F.sum("clicks").alias("clicks_30d"),
        F.sum("cost_krw").alias("cost_30d"), F.sum("conversions").alias("conversions_30d"),
        F.sum("conversion_value").alias("revenue_30d"), F.avg("avg_rank").alias("avg_rank_30d"),
        F.count_distinct("event_date").alias("active_days_30d"))
    roas = safe_div("revenue_30d", "cost_30d")
    cost, conv = F.col("cost_30d"), F.col("conversions_30d")
    dead = (cost >= 50000) & (conv == 0)
    grade = first_match([(cost == 0, "INACTIVE"), (roas >= 5, "STAR"), (roas >= 2, "HEALTHY"),
                         (dead, "DEAD"), (roas < 1, "LOSING")], "MONITORING")
    action = first_match([(roas >= 5, "RAISE_BID"), (dead, "EXCLUDE"),
                          ((roas < 1) & (cost >= 20000), "LOWER_BID"), (roas >= 2, "KEEP")],
                         "COLLECT_DATA")
    return agg.select(
        *keys, "keyword_id", "impressions_30d", "clicks_30d", "cost_30d", "conversions_30d",
        "revenue_30d", "avg_rank_30d", F.col("active_days_30d").cast("long").alias("active_days_30d"),
        roas.alias("roas_30d"), pct("clicks_30d", "impressions_30d").alias("ctr_pct_30d"),
        safe_div("cost_30d", "clicks_30d").alias("cpc_30d"),
        pct("conversions_30d", "clicks_30d").alias("cvr_pct_30d"),
        grade.alias("keyword_grade"), action.alias("recommended_action"))


# N4 ------------------------------------------------------------------------

_LAGS = (("dod", 1), ("wow", 7), ("mom", 30))
_CHANGE_METRICS = (("imp", "impressions"), ("clk", "clicks"), ("cost", "cost_krw"),
                   ("pur", "purchases"), ("rev", "revenue"), ("roas", "_roas"))


def daily_totals(search_ads: DataFrame) -> DataFrame:
    """Account-wide daily sums over campaign rows."""
    return campaign_rows(search_ads).groupBy("event_date").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost_krw").alias("cost_krw"), F.sum("conversions").alias("purchases"),
        F.sum("conversion_value").alias("revenue"),
        F.count_distinct("campaign_id").alias("active_campaigns"))


def daily_comparison(search_ads: DataFrame) -> DataFrame:
    """Daily totals with day, week and month changes, an alert and an action.

    The lag window is unpartitioned on purpose: it runs over one row per
    calendar day with data, a table bounded by the calendar.
    """
    daily = daily_totals(search_ads).withColumn("_roas", safe_div("revenue", "cost_krw"))
    w = Window.orderBy("event_date")
    changes = {}
    for suffix, k in _LAGS:
        for short, col in _CHANGE_METRICS:
            changes[f"{short}_{suffix}_pct"] = F.round(
                chg_pct(F.col(col), F.lag(col, k).over(w)), 1)
    out = daily.withColumns(changes)
    rev, cost, roas = F.col("rev_wow_pct"), F.col("cost_wow_pct"), F.col("roas_wow_pct")
    alert = first_match([(rev <= -20, "REVENUE_DROP"), (rev >= 20, "REVENUE_RISE"),
                         (cost >= 30, "COST_RISE"), (cost <= -30, "COST_DROP"),
                         (roas <= -15, "ROAS_DROP")], "NORMAL")
    action = first_match([((rev <= -20) & (cost >= 0), "CHECK_QUALITY"),
                          ((rev <= -20) & (cost < 0), "RESTORE_BUDGET"),
                          (roas <= -15, "LOWER_BIDS"),
                          ((cost >= 30) & (rev >= 0), "KEEP_BUDGET")], "MONITOR")
    change_cols = [f"{short}_{suffix}_pct" for suffix, _ in _LAGS for short, _ in _CHANGE_METRICS]
    return out.select(
        "event_date", "impressions", "clicks", "cost_krw", "purchases", "revenue",
        F.round(pct("clicks", "impressions"), 2).alias("ctr_pct"),
        F.round(safe_div("cost_krw", "clicks"), 0).alias("cpc_krw"),
        F.round(safe_div("cost_krw", "purchases"), 0).alias("cpa_krw"),
        F.round(F.col("_roas"), 2).alias("roas"),
        F.round(pct("purchases", "clicks"), 2).alias("click_cvr_pct"),
        F.col("active_campaigns").cast("long").alias("active_campaigns"),
        *change_cols, alert.alias("alert_status"), action.alias("recommended_action"))


# N5 ------------------------------------------------------------------------

def campaign_type_trend(search_ads: DataFrame) -> DataFrame:
    """Daily metrics per campaign type with week-over-week changes and a grade."""
    daily = campaign_rows(search_ads).groupBy("event_date", "campaign_type").agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost_krw").alias("cost_krw"), F.sum("conversions").alias("purchases"),
        F.sum("conversion_value").alias("revenue"))
    daily = daily.withColumn("_roas", safe_div("revenue", "cost_krw"))
    w = Window.partitionBy("campaign_type").orderBy("event_date")

    def wow(col):
        return F.round(chg_pct(F.col(col), F.lag(col, 7).over(w)), 1)

    roas = F.col("_roas")
    grade = first_match([(roas >= 5, "HIGH_ROAS"), (roas >= 2, "STABLE"), (roas >= 1, "BREAKEVEN")],
                        "LOSS")
    return daily.select(
        "event_date", "campaign_type", F.col("campaigns").cast("long").alias("campaigns"),
        "impressions", "clicks", "cost_krw", "purchases", "revenue",
        F.round(pct("clicks", "impressions"), 2).alias("ctr_pct"),
        F.round(safe_div("cost_krw", "clicks"), 0).alias("cpc_krw"),
        F.round(roas, 2).alias("roas"),
        wow("cost_krw").alias("cost_wow_pct"), wow("revenue").alias("rev_wow_pct"),
        wow("clicks").alias("clk_wow_pct"), wow("_roas").alias("roas_wow_pct"),
        grade.alias("grade"))


# N6 ------------------------------------------------------------------------

def keyword_trend(search_ads: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Seven-row moving means, weekly changes and trend per keyword and
    campaign; windows see all history, the date filter applies after."""
    daily = (search_ads.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
             .groupBy("event_date", "keyword", "campaign_name", "campaign_type").agg(
                 F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("cost_krw").alias("cost_krw"), F.sum("conversions").alias("purchases"),
                 F.sum("conversion_value").alias("revenue")))
    w = Window.partitionBy("keyword", "campaign_name").orderBy("event_date", "campaign_type")
    ma = w.rowsBetween(-6, 0)
    t = daily.withColumns({
        "_imp_ma": F.avg("impressions").over(ma), "_clk_ma": F.avg("clicks").over(ma),
        "_cost_ma": F.avg("cost_krw").over(ma), "_pur_ma": F.avg("purchases").over(ma),
        "_rev_ma": F.avg("revenue").over(ma),
        "_p_imp": F.lag("impressions", 7).over(w), "_p_clk": F.lag("clicks", 7).over(w),
        "_p_cost": F.lag("cost_krw", 7).over(w), "_p_rev": F.lag("revenue", 7).over(w)})
    t = t.withColumn("_prev_rev_ma", F.lag("_rev_ma", 7).over(w))
    trend = safe_div(F.col("_rev_ma") - F.col("_prev_rev_ma"), "_prev_rev_ma")
    direction = first_match([(trend >= 0.15, "RISING"), (trend <= -0.15, "FALLING")], "FLAT")
    t = t.filter(F.col("event_date") >= F.lit(_d(as_of) - dt.timedelta(days=days)))
    return t.select(
        "event_date", "keyword", "campaign_name", "campaign_type", "impressions", "clicks",
        "cost_krw", "purchases", "revenue",
        F.round(pct("clicks", "impressions"), 2).alias("ctr_pct"),
        F.round(safe_div("cost_krw", "clicks"), 0).alias("cpc_krw"),
        F.round(safe_div("revenue", "cost_krw"), 2).alias("roas"),
        F.round(pct("purchases", "clicks"), 2).alias("click_cvr_pct"),
        F.round("_imp_ma", 0).alias("imp_7d_avg"), F.round("_clk_ma", 1).alias("clk_7d_avg"),
        F.round("_cost_ma", 0).alias("cost_7d_avg"), F.round("_pur_ma", 1).alias("pur_7d_avg"),
        F.round("_rev_ma", 0).alias("rev_7d_avg"),
        F.round(chg_pct("impressions", "_p_imp"), 1).alias("imp_wow_pct"),
        F.round(chg_pct("clicks", "_p_clk"), 1).alias("clk_wow_pct"),
        F.round(chg_pct("cost_krw", "_p_cost"), 1).alias("cost_wow_pct"),
        F.round(chg_pct("revenue", "_p_rev"), 1).alias("rev_wow_pct"),
        direction.alias("trend_direction"))


# N7 ------------------------------------------------------------------------

def _argbest(name: Column, value: Column, highest: bool) -> Column:
    """Name with the highest (or lowest) non-NULL value, ties to the least name."""
    key = F.when(value.isNotNull(), F.struct((-value if highest else value).alias("v"),
                                             name.alias("n")))
    return F.min_by(name, key)


def weekly_insights(search_ads: DataFrame) -> DataFrame:
    """One row: the last seven days against the seven before, the campaigns
    behind the change and a verdict."""
    rows = campaign_rows(search_ads)
    latest = rows.agg(F.max("event_date").alias("latest_date"))
    r = rows.crossJoin(F.broadcast(latest))
    recent = F.col("event_date").between(F.date_sub("latest_date", 6), F.col("latest_date"))
    prev = F.col("event_date").between(F.date_sub("latest_date", 13), F.date_sub("latest_date", 7))

    def s(col, cond):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0))

    per = r.groupBy("campaign_name", "latest_date").agg(
        s("cost_krw", recent).cast("double").alias("rc"), s("cost_krw", prev).cast("double").alias("pc"),
        s("conversion_value", recent).cast("double").alias("rr"),
        s("conversion_value", prev).cast("double").alias("pr"),
        s("conversions", recent).cast("long").alias("rv"), s("conversions", prev).cast("long").alias("pv"))
    spent = (F.col("rc") > 0) | (F.col("pc") > 0)
    name = F.when(spent, F.col("campaign_name"))
    rev_d = F.when(spent, F.col("rr") - F.col("pr"))
    cost_d = F.when(spent, F.col("rc") - F.col("pc"))
    roas_r = F.when(spent, safe_div("rr", "rc"))
    one = per.groupBy("latest_date").agg(
        F.sum("rc").alias("recent_cost"), F.sum("pc").alias("previous_cost"),
        F.sum("rr").alias("recent_revenue"), F.sum("pr").alias("previous_revenue"),
        F.sum("rv").alias("recent_conversions"), F.sum("pv").alias("previous_conversions"),
        _argbest(name, rev_d, True).alias("best_revenue_campaign"),
        _argbest(name, rev_d, False).alias("worst_revenue_campaign"),
        _argbest(name, cost_d, True).alias("cost_rise_campaign"),
        _argbest(name, cost_d, False).alias("cost_drop_campaign"),
        _argbest(name, roas_r, True).alias("best_roas_campaign"))
    rev_chg = chg_pct("recent_revenue", "previous_revenue")
    cost_chg = chg_pct("recent_cost", "previous_cost")
    one = one.withColumns({"revenue_change_pct": rev_chg, "cost_change_pct": cost_chg})
    verdict = first_match([(F.col("revenue_change_pct") <= -15, "DECLINE"),
                           (F.col("revenue_change_pct") >= 15, "GROWTH")], "STABLE")
    one = one.withColumn("verdict", verdict)
    action = first_match([
        ((F.col("verdict") == "DECLINE") & (F.col("cost_change_pct") >= 0), "FIX_EFFICIENCY"),
        ((F.col("verdict") == "DECLINE") & (F.col("cost_change_pct") < 0), "RESTORE_BUDGET"),
        (F.col("verdict") == "GROWTH", "SCALE")], "HOLD")
    return one.select(
        "latest_date", "recent_cost", "previous_cost", "recent_revenue", "previous_revenue",
        "recent_conversions", "previous_conversions",
        safe_div("recent_revenue", "recent_cost").alias("recent_roas"),
        safe_div("previous_revenue", "previous_cost").alias("previous_roas"),
        "cost_change_pct", "revenue_change_pct", "best_revenue_campaign",
        "worst_revenue_campaign", "cost_rise_campaign", "cost_drop_campaign",
        "best_roas_campaign", "verdict", action.alias("action"))


# I14 -----------------------------------------------------------------------

def search_load_audit(search_batches: DataFrame) -> DataFrame:
    """Per-brand audit of landed search-ad batches."""
    agg = search_batches.groupBy("brand").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fetched_at").alias("fetches"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        F.sum("cost_krw").alias("cost_krw"), F.sum("conversion_value").alias("revenue"))
    return agg.select("brand", "rows", F.col("fetches").cast("long").alias("fetches"),
                      "first_date", "last_date", "cost_krw", "revenue",
                      safe_div("revenue", "cost_krw").alias("roas"))


def loaded_by_brand(search_ads: DataFrame) -> DataFrame:
    """Rows, cost, revenue and ROAS per brand of a loaded table."""
    agg = search_ads.groupBy("brand").agg(F.count(F.lit(1)).alias("rows"), F.sum("cost_krw").alias("cost_krw"),
                                          F.sum("conversion_value").alias("revenue"))
    return agg.withColumn("roas", safe_div("revenue", "cost_krw"))
