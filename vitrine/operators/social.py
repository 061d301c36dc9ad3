"""Paid-social marts: spend against site results, creative performance,
appeal tagging, wear-out and audience breakdowns.

The platform side (one row per ad and day) and the site side (events of
sessions that arrived from an ad) are each aggregated to the (day, ad)
grain before they meet, so the join is between two compact tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.config import AS_OF, META_SOURCES, SOCIAL_CONTENT_SOURCES
from vitrine.functions import first_match, pct, safe_div
from vitrine.functions.rules import lexicon_rules, tag_array
from vitrine.operators import web
from vitrine.sources.tables import filter_shards


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _days_before(as_of, n: int) -> dt.date:
    return _d(as_of) - dt.timedelta(days=n)


# A1 ------------------------------------------------------------------------

SEARCH_SOURCE_WORDS = ("google", "naver", "kakao", "tiktok")


def normalise_source(source: Column) -> Column:
    s = F.lower(source)
    rules = [(s.isin(*META_SOURCES), "meta")]
    rules += [(s.contains(w), w) for w in SEARCH_SOURCE_WORDS]
    return first_match(rules, s)


def channel_spend(channel_mart: DataFrame, ad_spend: DataFrame, campaign_map: DataFrame,
                  as_of=AS_OF) -> DataFrame:
    """Paid-social spend beside site sessions and revenue per day, channel
    and campaign, with CAC, CPA, ROAS and LTV/CAC."""
    start = _days_before(as_of, 90)
    site = (channel_mart.filter(F.col("event_date") >= F.lit(start))
            .withColumn("source_norm", normalise_source(F.col("source")))
            .withColumn("campaign_norm", F.lower("campaign"))
            .groupBy("event_date", "source_norm", "campaign_norm").agg(
                F.sum("users").alias("users"), F.sum("sessions").alias("sessions"),
                F.sum("add_to_carts").alias("add_to_carts"),
                F.sum("checkouts").alias("checkouts"),
                F.sum("purchases").alias("purchases"),
                F.sum("revenue").alias("ga_revenue"),
                F.min("campaign").alias("ga_campaign")))
    # The alias map is configuration (a few rows); broadcasting it is safe.
    cmap = campaign_map.select(F.col("meta_campaign").alias("_mc"),
                               F.col("ga_campaign").alias("_gc"))
    spend = (ad_spend.filter((F.col("platform") == "meta")
                             & (F.col("event_date") >= F.lit(start)))
             .distinct()
             .join(F.broadcast(cmap), F.col("utm_campaign") == F.col("_mc"), "left")
             .withColumn("campaign_norm",
                         F.coalesce(F.lower("_gc"), F.lower("utm_campaign")))
             .groupBy("event_date", "campaign_norm", "platform",
                      F.col("utm_campaign").alias("meta_campaign")).agg(
                 F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("spend_krw").alias("spend_krw"),
                 F.sum("platform_conversions").alias("platform_conversions"),
                 F.sum("platform_revenue").alias("platform_revenue"))
             .withColumn("source_norm", F.lit("meta")))
    g, s = site.alias("g"), spend.alias("s")
    j = g.join(s, (F.col("g.event_date") == F.col("s.event_date"))
               & (F.col("g.source_norm") == F.col("s.source_norm"))
               & (F.col("g.campaign_norm") == F.col("s.campaign_norm")), "full")
    sp = F.col("s.spend_krw").cast("double")
    users, purchases, rev = F.col("g.users"), F.col("g.purchases"), F.col("g.ga_revenue")
    return j.select(
        F.coalesce("g.event_date", "s.event_date").alias("event_date"),
        F.coalesce("g.source_norm", "s.source_norm").alias("utm_source"),
        F.col("s.meta_campaign").alias("meta_campaign"),
        F.col("g.ga_campaign").alias("ga_campaign"),
        F.coalesce("g.campaign_norm", "s.campaign_norm").alias("utm_campaign"),
        F.col("s.platform").alias("platform"),
        F.col("s.impressions").alias("impressions"), F.col("s.clicks").alias("clicks"),
        F.col("s.spend_krw").alias("spend_krw"),
        F.col("s.platform_conversions").alias("platform_conversions"),
        F.col("s.platform_revenue").alias("platform_revenue"),
        users.alias("users"), F.col("g.sessions").alias("sessions"),
        F.col("g.add_to_carts").alias("add_to_carts"),
        F.col("g.checkouts").alias("checkouts"), purchases.alias("purchases"),
        rev.alias("ga_revenue"), users.alias("acquired_users"),
        F.round(safe_div(sp, "s.clicks"), 0).alias("cpc"),
        F.round(safe_div(sp, "s.impressions") * 1000, 0).alias("cpm"),
        F.round(pct("s.clicks", "s.impressions"), 3).alias("ctr_pct"),
        F.round(safe_div(sp, users), 0).alias("cac_krw"),
        F.round(safe_div(sp, purchases), 0).alias("cpa_krw"),
        F.round(safe_div(rev, sp), 2).alias("roas"),
        F.round(safe_div(F.col("s.platform_revenue").cast("double"), sp), 2).alias("platform_roas"),
        F.round(pct(purchases, "s.clicks"), 3).alias("click_to_purchase_pct"),
        F.round(safe_div(rev, users), 0).alias("ltv_estimate_krw"),
        F.round(safe_div(safe_div(rev, users), safe_div(sp, users)), 2).alias("ltv_cac_ratio"),
    )


# A2 ------------------------------------------------------------------------

def creative_performance(ad_insights: DataFrame, web_events: DataFrame,
                         as_of=AS_OF) -> DataFrame:
    """Per ad and day: platform delivery beside on-site behaviour of the
    sessions that arrived from the ad."""
    start = _days_before(as_of, 60)
    keys = ["event_date", "ad_id", "ad_name", "campaign_name", "adset_name"]
    meta = ad_insights.filter(F.col("event_date") >= F.lit(start)).groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"),
        F.avg("frequency").alias("frequency"), F.sum("spend_krw").alias("spend_krw"),
        F.sum("clicks").alias("clicks"), F.sum("meta_purchases").alias("meta_purchases"),
        F.sum("meta_purchase_value").alias("meta_purchase_value"))
    ctr = pct("clicks", "impressions")
    meta = meta.select(
        *keys, "impressions", "reach", "frequency", "spend_krw",
        safe_div("spend_krw", "clicks").alias("cpc"),
        safe_div(F.col("spend_krw") * 1000, "impressions").alias("cpm"),
        "clicks", ctr.alias("ctr_pct"), F.col("clicks").alias("link_clicks"),
        ctr.alias("link_ctr_pct"), "meta_purchases",
        *[F.lit(None).cast("long").alias(c) for c in
          ("meta_add_to_cart", "meta_initiate_checkout", "meta_view_content")],
        "meta_purchase_value",
        safe_div("meta_purchase_value", "spend_krw").alias("meta_roas"),
        *[F.lit(None).cast("long").alias(c) for c in
          ("video_p25", "video_p50", "video_p75", "video_p100")],
        F.lit(None).cast("double").alias("video_avg_watch_sec"),
        F.lit(None).cast("double").alias("video_hold_rate_pct"))
    ev = web.flatten(filter_shards(web_events, start, _days_before(as_of, 1))).filter(
        F.lower(F.coalesce("param_source", F.lit(""))).isin(*SOCIAL_CONTENT_SOURCES)
        & F.col("param_content").isNotNull() & (F.col("param_content") != ""))
    name = F.col("event_name")

    def flag(n):
        return F.max((name == n).cast("int"))

    sess = ev.groupBy(F.col("shard_event_date").alias("event_date"),
                      F.col("param_content").alias("ad_id"),
                      "user_pseudo_id", "session_id").agg(
        (F.sum("engagement_msec") / 1000.0).alias("engagement_sec"),
        F.max("percent_scrolled").alias("max_scroll"),
        flag("view_item").alias("pdp"), flag("add_to_cart").alias("atc"),
        flag("login").alias("login"), flag("sign_up").alias("signup"),
        flag("begin_checkout").alias("checkout"), flag("purchase").alias("purchase"),
        F.coalesce(F.sum(F.when(name == "purchase", F.col("revenue"))), F.lit(0.0))
        .alias("revenue"))
    site = sess.groupBy("event_date", "ad_id").agg(
        F.count_distinct("user_pseudo_id").alias("ga_users"),
        F.count_distinct("session_id").alias("ga_sessions"),
        F.round(F.avg("engagement_sec"), 1).alias("ga_avg_engagement_sec"),
        F.round(F.avg("max_scroll"), 1).alias("ga_avg_scroll_depth_pct"),
        F.sum("pdp").cast("long").alias("ga_pdp_views"),
        F.sum("atc").cast("long").alias("ga_add_to_cart"),
        F.sum("login").cast("long").alias("ga_logins"),
        F.sum("signup").cast("long").alias("ga_signups"),
        F.sum("checkout").cast("long").alias("ga_checkouts"),
        F.sum("purchase").cast("long").alias("ga_purchases"),
        F.sum("revenue").alias("ga_revenue"))
    site = site.withColumn("ga_session_cvr_pct", pct("ga_purchases", "ga_sessions"))
    out = meta.join(site, ["event_date", "ad_id"], "left")
    return out.withColumns({
        "ga_cac_krw": F.round(safe_div("spend_krw", "ga_purchases"), 0),
        "ga_roas": F.round(safe_div("ga_revenue", "spend_krw"), 3),
    })


# A3 ------------------------------------------------------------------------

def creative_type(video_id: Column, image_url: Column) -> Column:
    return first_match([(video_id.isNotNull(), "video"), (image_url.isNotNull(), "image")],
                       "other")


def tagged_creatives(creatives: DataFrame, lexicon: DataFrame, scope: str = "appeal",
                     ignore_case: bool = False) -> DataFrame:
    """One row per (ad, appeal tag); an ad with no tag gets 'unclassified'.

    The lexicon is configuration, folded into one projection of literal
    patterns.  Text is lower-cased before matching unless ``ignore_case``
    asks for case-insensitive patterns instead.
    """
    rules = lexicon_rules(lexicon, scope)
    if ignore_case:
        rules = [(t, "(?i)" + p) for t, p in rules]
    text = F.lower(F.concat(F.coalesce("body_text", F.lit("")), F.lit(" "),
                            F.coalesce("title_text", F.lit(""))))
    ads = creatives.select("ad_id", "video_id", "image_url", "body_text", "title_text").distinct()
    tags = tag_array(text, rules)
    return ads.select(
        "ad_id", creative_type(F.col("video_id"), F.col("image_url")).alias("creative_type"),
        F.explode(F.when(F.size(tags) > 0, tags)
                  .otherwise(F.array(F.lit("unclassified")))).alias("appeal_tag"))


def creative_appeal(creatives: DataFrame, creative_mart: DataFrame, lexicon: DataFrame,
                    as_of=AS_OF) -> DataFrame:
    """Daily performance per appeal tag and creative type (every tag gets
    its ad's full metrics, so tags do not add up to totals)."""
    perf_cols = ["impressions", "spend_krw", "clicks", "meta_purchases",
                 "meta_purchase_value", "ga_sessions", "ga_add_to_cart",
                 "ga_purchases", "ga_revenue"]
    perf = (creative_mart.filter(F.col("event_date") >= F.lit(_days_before(as_of, 60)))
            .groupBy("event_date", "ad_id")
            .agg(*[F.sum(c).alias(c) for c in perf_cols]))
    tagged = tagged_creatives(creatives, lexicon)
    j = perf.join(tagged, "ad_id")
    agg = j.groupBy("event_date", "appeal_tag", "creative_type").agg(
        F.count_distinct("ad_id").alias("creative_count"),
        *[F.sum(c).alias(c) for c in perf_cols])
    return agg.select(
        "event_date", "appeal_tag", "creative_type", "creative_count", "impressions",
        "spend_krw", "clicks",
        pct("clicks", "impressions").alias("ctr_pct"),
        safe_div("spend_krw", "clicks").alias("cpc_krw"),
        safe_div(F.col("spend_krw") * 1000, "impressions").alias("cpm_krw"),
        "meta_purchases", "meta_purchase_value",
        safe_div("meta_purchase_value", "spend_krw").alias("meta_roas"),
        "ga_sessions", "ga_add_to_cart", "ga_purchases", "ga_revenue",
        safe_div("ga_revenue", "spend_krw").alias("ga_roas"),
        pct("ga_purchases", "ga_sessions").alias("ga_cvr_pct"),
        safe_div("spend_krw", "ga_purchases").alias("ga_cac_krw"))


# A4 ------------------------------------------------------------------------

FATIGUE_POINTS = {"sig_high_freq": 25, "sig_ctr_decline": 30, "sig_cpc_rise": 15,
                  "sig_cpm_rise": 10, "sig_long_running": 20}


def creative_fatigue(creative_mart: DataFrame, as_of=AS_OF) -> DataFrame:
    """Wear-out signals comparing an ad's first active week with the last
    seven days; score, grade and estimated days left.

    All windows are conditional sums of one grouped aggregation per ad,
    after the ad's first active day is attached by a small join.
    """
    perf = creative_mart.filter(F.col("event_date") >= F.lit(_days_before(as_of, 60)))
    active = F.col("spend_krw") > 0
    life = perf.groupBy("ad_id").agg(
        F.max(F.struct("event_date", "ad_name", "campaign_name", "adset_name")).alias("_names"),
        F.min(F.when(active, F.col("event_date"))).alias("first_active_date"),
        F.max(F.when(active, F.col("event_date"))).alias("last_active_date"),
        F.count_distinct(F.when(active, F.col("event_date"))).alias("active_days"))
    life = life.filter(F.col("first_active_date").isNotNull())
    j = perf.join(life.select("ad_id", "first_active_date"), "ad_id")
    recent = F.col("event_date").between(F.lit(_days_before(as_of, 7)), F.lit(_days_before(as_of, 1)))
    first = F.col("event_date").between(F.col("first_active_date"),
                                        F.date_add("first_active_date", 6))

    def s(col, cond=None):
        return F.sum(F.col(col) if cond is None else F.when(cond, F.col(col)))

    wf = F.col("frequency") * F.col("impressions")
    win = j.groupBy("ad_id").agg(
        s("spend_krw").alias("life_spend"), s("clicks").alias("life_clicks"),
        s("impressions").alias("life_imps"),
        s("spend_krw", recent).alias("recent_spend"), s("clicks", recent).alias("r_clicks"),
        s("impressions", recent).alias("r_imps"),
        F.sum(F.when(recent, wf)).alias("r_wf"),
        s("spend_krw", first).alias("f_spend"), s("clicks", first).alias("f_clicks"),
        s("impressions", first).alias("f_imps"))
    t = life.join(win, "ad_id")
    t = t.select(
        "ad_id", F.col("_names.ad_name").alias("ad_name"),
        F.col("_names.campaign_name").alias("campaign_name"),
        F.col("_names.adset_name").alias("adset_name"),
        "first_active_date", "last_active_date",
        (F.datediff("last_active_date", "first_active_date") + 1).cast("long").alias("running_days"),
        F.col("active_days").cast("long").alias("active_days"),
        "life_spend", pct("life_clicks", "life_imps").alias("life_ctr"),
        "recent_spend", pct("r_clicks", "r_imps").alias("recent_ctr"),
        safe_div("recent_spend", "r_clicks").alias("recent_cpc"),
        safe_div(F.col("recent_spend") * 1000, "r_imps").alias("recent_cpm"),
        safe_div("r_wf", "r_imps").alias("recent_freq"),
        pct("f_clicks", "f_imps").alias("first_ctr"),
        safe_div("f_spend", "f_clicks").alias("first_cpc"),
        safe_div(F.col("f_spend") * 1000, "f_imps").alias("first_cpm"))

    def change(cur, base):
        return F.when(F.col(base) > 0, (F.col(cur) - F.col(base)) / F.col(base))

    t = t.withColumns({"_ctr_chg": change("recent_ctr", "first_ctr"),
                       "_cpc_chg": change("recent_cpc", "first_cpc"),
                       "_cpm_chg": change("recent_cpm", "first_cpm")})

    def sig(cond):
        return F.coalesce(cond, F.lit(False)).cast("long")

    t = t.withColumns({
        "ctr_change_pct": F.col("_ctr_chg") * 100,
        "cpc_change_pct": F.col("_cpc_chg") * 100,
        "cpm_change_pct": F.col("_cpm_chg") * 100,
        "sig_high_freq": sig(F.col("recent_freq") >= 3),
        "sig_ctr_decline": sig(F.col("_ctr_chg") <= -0.25),
        "sig_cpc_rise": sig(F.col("_cpc_chg") >= 0.30),
        "sig_cpm_rise": sig(F.col("_cpm_chg") >= 0.25),
        "sig_long_running": sig((F.col("running_days") >= 30) & (F.col("recent_freq") >= 2.5)),
    })
    sig_cols = list(FATIGUE_POINTS)
    count = sum((F.col(c) for c in sig_cols[1:]), F.col(sig_cols[0]))
    score = sum((F.col(c) * p for c, p in list(FATIGUE_POINTS.items())[1:]),
                F.col(sig_cols[0]) * FATIGUE_POINTS[sig_cols[0]])
    t = t.withColumns({"signal_count": count.cast("long"), "fatigue_score": score.cast("long")})
    grade = first_match([
        (F.coalesce(F.col("recent_spend"), F.lit(0.0)) <= 0, "NO_SPEND"),
        (F.col("life_spend") < 10000, "INSUFFICIENT"),
        (F.col("signal_count") >= 4, "CRITICAL"),
        (F.col("signal_count") == 3, "HIGH"),
        (F.col("signal_count") == 2, "MEDIUM"),
        (F.col("signal_count") == 1, "LOW"),
    ], "HEALTHY")
    ratio = safe_div("recent_ctr", "first_ctr")
    d = F.lit(1.0) - ratio
    days_left = F.when(d >= 0.05, F.greatest(
        F.lit(0), F.round(F.col("running_days") * (ratio - 0.3) / d, 0).cast("long")))
    return t.select(
        "ad_id", "ad_name", "campaign_name", "adset_name", "first_active_date",
        "last_active_date", "running_days", "active_days", "life_spend", "life_ctr",
        "recent_spend", "recent_ctr", "recent_cpc", "recent_cpm", "recent_freq",
        "first_ctr", "first_cpc", "first_cpm", "ctr_change_pct", "cpc_change_pct",
        "cpm_change_pct", *sig_cols, "signal_count", "fatigue_score",
        grade.alias("fatigue_grade"), days_left.cast("long").alias("est_days_left"))


# A5–A7 ----------------------------------------------------------------------

_AD_KEYS = ["event_date", "ad_id", "ad_name", "campaign_name", "adset_name"]


def _unknown(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("unknown")).alias(col)


def creative_demographics(breakdowns: DataFrame) -> DataFrame:
    """Per ad and day: delivery and purchase metrics by age bracket and gender."""
    rows = breakdowns.filter((F.col("breakdown") == "age_gender")
                             & ~(F.col("age_bracket").isNull() & F.col("gender").isNull()))
    rows = rows.select(*_AD_KEYS, _unknown("age_bracket"), _unknown("gender"),
                       "impressions", "reach", "clicks", "spend_krw",
                       "meta_purchases", "meta_purchase_value")
    agg = rows.groupBy(*_AD_KEYS, "age_bracket", "gender").agg(
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"),
        F.sum("clicks").alias("clicks"), F.sum("spend_krw").alias("spend_krw"),
        F.sum("meta_purchases").alias("purchases"),
        F.sum("meta_purchase_value").alias("revenue"))
    return agg.withColumns({
        "ctr_pct": pct("clicks", "impressions"),
        "cpc_krw": safe_div("spend_krw", "clicks"),
        "cpm_krw": safe_div(F.col("spend_krw") * 1000, "impressions"),
        "click_cvr_pct": pct("purchases", "clicks"),
        "roas": safe_div("revenue", "spend_krw"),
        "cpa_krw": safe_div("spend_krw", "purchases"),
    })


def creative_placement(breakdowns: DataFrame) -> DataFrame:
    """Per ad and day: delivery, link, cart and purchase metrics by placement."""
    rows = breakdowns.filter(F.col("breakdown") == "placement").select(
        *_AD_KEYS, _unknown("publisher_platform"), _unknown("platform_position"),
        "impressions", "reach", "clicks", "inline_link_clicks", "spend_krw",
        "meta_purchases", "meta_purchase_value", "meta_add_to_cart", "meta_initiate_checkout")
    agg = rows.groupBy(*_AD_KEYS, "publisher_platform", "platform_position").agg(
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"),
        F.sum("clicks").alias("clicks"), F.sum("inline_link_clicks").alias("link_clicks"),
        F.sum("spend_krw").alias("spend_krw"), F.sum("meta_purchases").alias("purchases"),
        F.sum("meta_purchase_value").alias("revenue"),
        F.sum("meta_add_to_cart").alias("add_to_cart"),
        F.sum("meta_initiate_checkout").alias("initiate_checkout"))
    return agg.select(
        *_AD_KEYS, "publisher_platform", "platform_position",
        F.concat("publisher_platform", F.lit(" - "), "platform_position").alias("placement"),
        "impressions", "reach", "clicks", "link_clicks", "spend_krw", "purchases",
        "revenue", "add_to_cart", "initiate_checkout",
        pct("clicks", "impressions").alias("ctr_pct"),
        pct("link_clicks", "impressions").alias("link_ctr_pct"),
        pct("purchases", "clicks").alias("click_cvr_pct"),
        safe_div("spend_krw", "clicks").alias("cpc_krw"),
        safe_div(F.col("spend_krw") * 1000, "impressions").alias("cpm_krw"),
        safe_div("spend_krw", "purchases").alias("cpa_krw"),
        safe_div("revenue", "spend_krw").alias("roas"))


def creative_region(breakdowns: DataFrame) -> DataFrame:
    """Per ad and day: delivery and purchase metrics by region."""
    rows = breakdowns.filter(F.col("breakdown") == "region").select(
        *_AD_KEYS, _unknown("region"), "impressions", "clicks", "spend_krw",
        "meta_purchases", "meta_purchase_value")
    agg = rows.groupBy(*_AD_KEYS, "region").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("spend_krw").alias("spend_krw"), F.sum("meta_purchases").alias("purchases"),
        F.sum("meta_purchase_value").alias("revenue"))
    return agg.withColumns({
        "ctr_pct": pct("clicks", "impressions"),
        "click_cvr_pct": pct("purchases", "clicks"),
        "roas": safe_div("revenue", "spend_krw"),
    })
