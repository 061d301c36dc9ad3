"""Web behaviour marts over the site's event export.

``flatten`` pulls every typed key the marts use out of the nested export in
one projection; the marts then select only what they need and Catalyst
prunes the rest (unused bag lookups are never evaluated, and the Parquet
scan reads only the referenced columns).  Every aggregation is a grouped
``agg`` with map-side partial aggregation, so a key that holds a large share
of the rows (a crawler device, a hot day) is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import AS_OF, DEFAULT_DAY, US_PER_DAY
from vitrine.functions import (
    first_match,
    local_date_of_micros,
    local_hour_of_micros,
    param_int,
    param_str,
    pct,
    safe_div,
    user_prop,
    yyyymmdd_to_date,
)
from vitrine.operators.ranking import global_row_number, ntile_of
from vitrine.sources.tables import filter_shards

FLAT_COLUMNS = [
    "local_date", "shard_event_date", "event_ts", "event_name", "user_pseudo_id",
    "first_touch_ts", "session_id", "engagement_msec", "percent_scrolled",
    "page_location", "page_referrer", "page_title", "param_source", "param_medium",
    "param_content", "ts_source", "ts_medium", "ts_campaign", "device_category",
    "country", "region", "city", "age_bracket", "gender", "affinity", "in_market",
    "life_event", "revenue", "revenue_usd", "units", "transaction_id",
]


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


STAGING_MARKER = "event_us"


def flatten(web_events: DataFrame) -> DataFrame:
    """All typed fields of the export, plus the shard columns and raw time.

    A missing bag key gives NULL.  Strings are kept exactly as exported.
    A frame that is already flat (the staging table written by the mart
    refresh) is returned unchanged, so every mart reads either source.
    """
    if STAGING_MARKER in web_events.columns and "event_params" not in web_events.columns:
        return web_events
    ts = F.col("event_timestamp")
    return web_events.select(
        "shard_date", "is_intraday",
        local_date_of_micros(ts).alias("local_date"),
        yyyymmdd_to_date(F.col("event_date")).alias("shard_event_date"),
        F.timestamp_micros(ts).alias("event_ts"),
        ts.alias("event_us"),
        "event_name", "user_pseudo_id",
        F.col("user_first_touch_timestamp").alias("first_touch_ts"),
        param_int("ga_session_id").alias("session_id"),
        param_int("ga_session_number").alias("session_number"),
        param_int("engagement_time_msec").alias("engagement_msec"),
        param_int("percent_scrolled").alias("percent_scrolled"),
        param_str("page_location").alias("page_location"),
        param_str("page_referrer").alias("page_referrer"),
        param_str("page_title").alias("page_title"),
        param_str("source").alias("param_source"),
        param_str("medium").alias("param_medium"),
        param_str("content").alias("param_content"),
        param_str("outbound").alias("outbound"),
        F.col("traffic_source.source").alias("ts_source"),
        F.col("traffic_source.medium").alias("ts_medium"),
        F.col("traffic_source.name").alias("ts_campaign"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        user_prop("age_bracket").alias("age_bracket"),
        user_prop("gender").alias("gender"),
        user_prop("affinity_category").alias("affinity"),
        user_prop("in_market_segment").alias("in_market"),
        user_prop("life_event").alias("life_event"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        F.col("ecommerce.total_item_quantity").alias("units"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
    )


def flatten_events(web_events: DataFrame) -> DataFrame:
    """The staging table: one typed row per finalised event (repeats kept)."""
    return flatten(filter_shards(web_events)).select(*FLAT_COLUMNS)


def _is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def _count_event(name: str) -> Column:
    return F.count_if(_is(name))


def _sessions() -> Column:
    """Distinct (user, session id) pairs; pairs with a NULL never count."""
    return F.count_distinct("user_pseudo_id", "session_id")


def _first_touch_channel(lower: bool = False) -> list[Column]:
    cols = []
    for raw, dflt, name in (("ts_source", "(direct)", "source"),
                            ("ts_medium", "(none)", "medium"),
                            ("ts_campaign", "(not set)", "campaign")):
        c = F.coalesce(F.col(raw), F.lit(dflt))
        cols.append((F.lower(c) if lower else c).alias(name))
    return cols


# W1 ------------------------------------------------------------------------

def daily_kpi(web_events: DataFrame) -> DataFrame:
    """Store KPIs per Seoul date, first-touch channel, device and country."""
    ev = flatten(filter_shards(web_events)).select(
        F.col("local_date").alias("event_date"), *_first_touch_channel(),
        F.coalesce("device_category", F.lit("unknown")).alias("device"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
        "user_pseudo_id", "session_id", "event_name", "revenue_usd", "units")
    purchase = _is("purchase")
    agg = ev.groupBy("event_date", "source", "medium", "campaign", "device", "country").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        _sessions().alias("sessions"),
        _count_event("view_item").alias("pdp_views"),
        _count_event("add_to_cart").alias("add_to_carts"),
        _count_event("begin_checkout").alias("checkouts"),
        _count_event("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("revenue_usd"))), F.lit(0.0)).alias("_rev"),
        F.coalesce(F.sum(F.when(purchase, F.col("units"))), F.lit(0)).cast("long").alias("units_sold"),
    )
    return agg.select(
        "event_date", "source", "medium", "campaign", "device", "country",
        "users", "sessions", "pdp_views", "add_to_carts", "checkouts", "purchases",
        F.round("_rev", 2).alias("revenue"), "units_sold",
        F.round(pct("purchases", "users"), 3).alias("cvr_user_pct"),
        F.round(safe_div("_rev", "purchases"), 2).alias("aov"),
        F.round((F.lit(1.0) - safe_div("purchases", "add_to_carts")) * 100, 2)
        .alias("cart_abandonment_pct"),
    )


# W2 ------------------------------------------------------------------------

FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase",
                 "naverpay_start", "login_prompt_view", "login_method_select")


def funnel_dropoff(web_events: DataFrame) -> DataFrame:
    """Ordered session funnel, payment split and login sub-funnel, long form."""
    ev = flatten(filter_shards(web_events)).filter(
        F.col("event_name").isin(*FUNNEL_EVENTS)).select(
        "local_date", "user_pseudo_id", "session_id", "event_name", "event_us")

    def first(name):
        return F.min(F.when(_is(name), F.col("event_us")))

    sess = ev.groupBy("local_date", "user_pseudo_id", "session_id").agg(
        first("view_item").alias("t1"), first("add_to_cart").alias("t2"),
        first("begin_checkout").alias("t3"), first("purchase").alias("t4"),
        F.max(_is("naverpay_start")).alias("naverpay"),
        first("login_prompt_view").alias("lp"),
        F.max(F.when(_is("login_method_select"), F.col("event_us"))).alias("lms"),
    )
    s1 = F.col("t1").isNotNull()
    s2 = s1 & (F.col("t2") >= F.col("t1"))
    s3 = s2 & (F.col("t3") >= F.col("t2"))
    s4 = s3 & (F.col("t4") >= F.col("t3"))
    l1 = F.col("lp").isNotNull()
    l2 = l1 & (F.col("lms") >= F.col("lp"))
    flags = sess.select(
        F.col("local_date").alias("event_date"),
        F.coalesce(s1, F.lit(False)).alias("s1"), F.coalesce(s2, F.lit(False)).alias("s2"),
        F.coalesce(s3, F.lit(False)).alias("s3"), F.coalesce(s4, F.lit(False)).alias("s4"),
        F.coalesce(l1, F.lit(False)).alias("l1"), F.coalesce(l2, F.lit(False)).alias("l2"),
        F.when(F.col("naverpay"), F.lit("naverpay")).otherwise(F.lit("general")).alias("pay"))

    def step(funnel, segment, number, name, count):
        return F.struct(F.lit(funnel).alias("funnel_type"), F.lit(segment).alias("segment"),
                        F.lit(number).cast("long").alias("step_number"),
                        F.lit(name).alias("step_name"), count.cast("long").alias("sessions"))

    daily = flags.groupBy("event_date").agg(
        *[F.count_if(F.col(c)).alias(c) for c in ("s1", "s2", "s3", "s4", "l1", "l2")])
    main_steps = daily.select("event_date", F.inline(F.array(
        step("main_funnel", "all", 1, "view_item", F.col("s1")),
        step("main_funnel", "all", 2, "add_to_cart", F.col("s2")),
        step("main_funnel", "all", 3, "begin_checkout", F.col("s3")),
        step("main_funnel", "all", 4, "purchase", F.col("s4")),
        step("login_subfunnel", "all", 1, "login_prompt_view", F.col("l1")),
        step("login_subfunnel", "all", 2, "login_method_select", F.col("l2")),
    )))
    pay = flags.filter("s3").groupBy("event_date", "pay").agg(
        F.count(F.lit(1)).alias("p3"), F.count_if(F.col("s4")).alias("p4"))
    pay_steps = pay.select("event_date", F.inline(F.array(
        F.struct(F.lit("by_payment_method").alias("funnel_type"), F.col("pay").alias("segment"),
                 F.lit(3).cast("long").alias("step_number"),
                 F.lit("begin_checkout").alias("step_name"), F.col("p3").alias("sessions")),
        F.struct(F.lit("by_payment_method").alias("funnel_type"), F.col("pay").alias("segment"),
                 F.lit(4).cast("long").alias("step_number"),
                 F.lit("purchase").alias("step_name"), F.col("p4").alias("sessions")),
    )))
    steps = main_steps.unionByName(pay_steps)
    # Each (date, funnel, segment) group has at most four rows: a cheap window.
    g = Window.partitionBy("event_date", "funnel_type", "segment").orderBy("step_number")
    first_sessions = F.first("sessions").over(g.rowsBetween(Window.unboundedPreceding, 0))
    prev_sessions = F.lag("sessions", 1).over(g)
    return steps.select(
        "event_date", "funnel_type", "segment", "step_number", "step_name", "sessions",
        F.round(pct("sessions", first_sessions), 2).alias("pct_of_step1"),
        F.when(prev_sessions.isNull(), F.lit(None).cast("double"))
        .otherwise(F.round((F.lit(1.0) - safe_div(F.col("sessions"), prev_sessions)) * 100, 2))
        .alias("dropoff_from_prev_pct"),
    )


# W3 ------------------------------------------------------------------------

def monday_of(d: Column) -> Column:
    """The Monday on or before a date (independent of the session zone)."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def cohort_retention(web_events: DataFrame) -> DataFrame:
    """Weekly acquisition cohorts: retention, repurchase and revenue by week."""
    ev = flatten(filter_shards(web_events)).filter(
        F.col("event_name").isin("session_start", "purchase")
        & F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", monday_of(F.col("local_date")).alias("wk"),
        "event_name", "revenue_usd")
    # One row per (user, active week): bounded by the number of weeks.
    uw = ev.groupBy("user_pseudo_id", "wk").agg(
        F.max(_is("session_start")).alias("ss"),
        F.max(_is("purchase")).alias("pu"),
        F.sum(F.when(_is("purchase"), F.col("revenue_usd"))).alias("rev"))
    cohort = uw.groupBy("user_pseudo_id").agg(F.min("wk").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (uw.join(cohort, "user_pseudo_id")
             .withColumn("week_number", (F.datediff("wk", "cohort_week") / 7).cast("long"))
             .groupBy("cohort_week", "week_number").agg(
                 F.count_if("ss").alias("retained_users"),
                 F.count_if("pu").alias("repurchase_users"),
                 F.coalesce(F.sum("rev"), F.lit(0.0)).alias("rev")))
    out = cells.join(sizes, "cohort_week")
    return out.select(
        "cohort_week", "cohort_size", "week_number", "retained_users",
        F.round(pct("retained_users", "cohort_size"), 2).alias("retention_rate_pct"),
        "repurchase_users",
        F.round(pct("repurchase_users", "cohort_size"), 2).alias("repurchase_rate_pct"),
        F.round("rev", 2).alias("revenue"))


# W4 ------------------------------------------------------------------------

def multi_touch_attribution(web_events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """First, last, linear and position-based credit of purchase revenue.

    Identical purchase rows are combined into one purchase with a
    multiplicity, which is exact because they see the same touches.  The
    purchase-to-touch range join runs on (user, lookback bucket): each
    purchase probes its own bucket and the one before, so a heavy user is
    split across buckets instead of landing in one join task, and the
    residual predicate keeps the exact window.  Credits are then formed from
    per-purchase aggregates (touch count, first and last touch, touches per
    channel) without a per-purchase window.
    """
    span = lookback_days * US_PER_DAY
    ev = flatten(filter_shards(web_events)).filter(
        F.col("event_name").isin("purchase", "session_start")
        & F.col("user_pseudo_id").isNotNull())
    purchases = (ev.filter(_is("purchase") & F.col("revenue_usd").isNotNull())
                 .groupBy("user_pseudo_id", F.col("event_us").alias("pt"),
                          F.col("revenue_usd").alias("rev"))
                 .agg(F.count(F.lit(1)).alias("m"))
                 .withColumn("pid", F.xxhash64("user_pseudo_id", "pt", "rev")))
    probes = purchases.withColumn(
        "bucket", F.explode(F.array(F.floor(F.col("pt") / span),
                                    F.floor(F.col("pt") / span) - 1)))
    touches = ev.filter(_is("session_start")).select(
        "user_pseudo_id", F.col("event_us").alias("tt"), *_first_touch_channel(),
        F.floor(F.col("event_us") / span).alias("bucket"))
    pairs = probes.join(touches, ["user_pseudo_id", "bucket"]).filter(
        (F.col("tt") >= F.col("pt") - F.lit(span)) & (F.col("tt") <= F.col("pt")))
    key = ["pid", "user_pseudo_id", "pt", "rev", "m"]
    chan = F.struct("tt", "source", "medium", "campaign")
    per_purchase = pairs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.min(chan).alias("first"), F.max(chan).alias("last"))
    per_channel = pairs.groupBy("pid", "source", "medium", "campaign").agg(
        F.count(F.lit(1)).alias("c"))
    j = per_channel.join(per_purchase, "pid")
    n, c, rev, m = F.col("n"), F.col("c"), F.col("rev"), F.col("m")

    def is_(which):
        return ((F.col(f"{which}.source") == F.col("source"))
                & (F.col(f"{which}.medium") == F.col("medium"))
                & (F.col(f"{which}.campaign") == F.col("campaign"))).cast("double")

    f_hit, l_hit = is_("first"), is_("last")
    position = (F.when(n == 1, f_hit)
                .when(n == 2, F.lit(0.5) * (f_hit + l_hit))
                .otherwise(F.lit(0.4) * (f_hit + l_hit)
                           + F.lit(0.2) * (c - f_hit - l_hit) / (n - 2)))
    credit = j.select(
        local_date_of_micros(F.col("pt")).alias("event_date"), "source", "medium", "campaign",
        m.alias("m"),
        (rev * m * f_hit).alias("first_rev"), (rev * m * l_hit).alias("last_rev"),
        (rev * m * c / n).alias("linear_rev"), (rev * m * position).alias("position_rev"))
    agg = credit.groupBy("event_date", "source", "medium", "campaign").agg(
        F.sum("m").cast("long").alias("conversions_touched"),
        F.round(F.sum("first_rev"), 2).alias("first_touch_revenue"),
        F.round(F.sum("last_rev"), 2).alias("last_touch_revenue"),
        F.round(F.sum("linear_rev"), 2).alias("linear_revenue"),
        F.round(F.sum("position_rev"), 2).alias("position_based_revenue"))
    return agg


# W5 ------------------------------------------------------------------------

RFM_SEGMENT_RULES = (
    ("Champions", "r <= 2 AND f <= 2 AND m <= 2"),
    ("Loyal Customers", "f <= 2 AND m <= 2 AND r >= 3"),
    ("At Risk", "r >= 4 AND f <= 2 AND m <= 2"),
    ("New Customer", "r <= 2 AND frequency = 1"),
    ("Lost", "r >= 4 AND f >= 4 AND m >= 4"),
)


def rfm_segments(web_events: DataFrame, at_risk_first: bool = False) -> DataFrame:
    """Per-buyer value with quintile scores (1 best) and a named segment.

    Quintiles are exact NTILE(5) over all buyers, computed with a
    distributed global ranking rather than an unpartitioned window.
    """
    buys = flatten(filter_shards(web_events)).filter(
        _is("purchase") & F.col("revenue_usd").isNotNull()
        & F.col("user_pseudo_id").isNotNull())
    per = buys.groupBy("user_pseudo_id").agg(
        F.min("local_date").alias("first_purchase_date"),
        F.max("local_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue_usd").alias("_rev"))
    latest = per.agg(F.max("last_purchase_date").alias("_latest"))
    per = per.crossJoin(F.broadcast(latest)).select(
        "user_pseudo_id", "first_purchase_date", "last_purchase_date",
        F.datediff("_latest", "last_purchase_date").cast("long").alias("recency_days"),
        "frequency", F.round("_rev", 2).alias("monetary_ltv"),
        F.round(F.col("_rev") / F.col("frequency"), 2).alias("avg_order_value"))
    user = F.col("user_pseudo_id").asc()
    ranked, total = global_row_number(per, [F.col("recency_days").asc(), user], "_rr")
    ranked, _ = global_row_number(ranked, [F.col("frequency").desc(), user], "_fr")
    ranked, _ = global_row_number(ranked, [F.col("monetary_ltv").desc(), user], "_mr")
    tot = F.lit(total)
    scored = ranked.select(
        "*", ntile_of(F.col("_rr"), tot, 5).alias("r"),
        ntile_of(F.col("_fr"), tot, 5).alias("f"),
        ntile_of(F.col("_mr"), tot, 5).alias("m"))
    rules = list(RFM_SEGMENT_RULES)
    if at_risk_first:
        rules.insert(1, rules.pop(2))
    segment = first_match([(F.expr(cond), name) for name, cond in rules], "Regular")
    return scored.select(
        "user_pseudo_id", "first_purchase_date", "last_purchase_date", "recency_days",
        "frequency", "monetary_ltv", "avg_order_value",
        F.col("r").alias("r_score"), F.col("f").alias("f_score"), F.col("m").alias("m_score"),
        (F.col("r") + F.col("f") + F.col("m")).alias("rfm_total_score"),
        segment.alias("rfm_segment"))


# W6 ------------------------------------------------------------------------

def new_vs_returning(web_events: DataFrame) -> DataFrame:
    """Daily store KPIs for new and returning users (by first-touch date)."""
    ev = flatten(filter_shards(web_events))
    first_day = local_date_of_micros(F.coalesce(F.col("first_touch_ts"), F.col("event_us")))
    ev = ev.select(
        F.col("local_date").alias("event_date"),
        F.when(first_day == F.col("local_date"), F.lit("new")).otherwise(F.lit("returning"))
        .alias("user_type"),
        "user_pseudo_id", "session_id", "event_name", "revenue_usd")
    agg = ev.groupBy("event_date", "user_type").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        _sessions().alias("sessions"),
        _count_event("view_item").alias("pdp_views"),
        _count_event("add_to_cart").alias("add_to_carts"),
        _count_event("begin_checkout").alias("checkouts"),
        _count_event("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("revenue_usd"))), F.lit(0.0)).alias("_rev"))
    return agg.select(
        "event_date", "user_type", "users", "sessions", "pdp_views", "add_to_carts",
        "checkouts", "purchases", F.round("_rev", 2).alias("revenue"),
        F.round(pct("purchases", "users"), 3).alias("cvr_user_pct"),
        F.round(safe_div("_rev", "purchases"), 2).alias("aov"),
        F.round(safe_div("sessions", "users"), 2).alias("sessions_per_user"))


# W7 ------------------------------------------------------------------------

def time_heatmap(web_events: DataFrame) -> DataFrame:
    """KPIs by Seoul weekday (1 = Sunday) and hour over all finalised events."""
    ev = flatten(filter_shards(web_events)).select(
        F.dayofweek("local_date").cast("long").alias("day_of_week_num"),
        F.date_format("local_date", "EEEE").alias("day_of_week"),
        local_hour_of_micros(F.col("event_us")).alias("hour_of_day"),
        "user_pseudo_id", "session_id", "event_name", "revenue_usd")
    agg = ev.groupBy("day_of_week_num", "day_of_week", "hour_of_day").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        _sessions().alias("sessions"),
        _count_event("add_to_cart").alias("add_to_carts"),
        _count_event("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("revenue_usd"))), F.lit(0.0)).alias("_rev"))
    return agg.select(
        "day_of_week_num", "day_of_week", "hour_of_day", "users", "sessions",
        "add_to_carts", "purchases", F.round("_rev", 2).alias("revenue"),
        F.round(pct("purchases", "sessions"), 3).alias("cvr_session_pct"))


# W8 ------------------------------------------------------------------------

ENGAGEMENT_EVENTS = ("scroll", "click", "file_download", "video_start",
                     "video_progress", "video_complete", "page_view")


def engagement_tiers(web_events: DataFrame, day=DEFAULT_DAY, until=None) -> DataFrame:
    """Score the sessions of one day's shard, or of all shards from ``day`` to ``until``, by
    engagement actions and time; roll up by date and tier."""
    ev = flatten(filter_shards(web_events, day, until or day)).filter(
        F.col("event_name").isin(*ENGAGEMENT_EVENTS))
    sess = ev.groupBy(F.col("shard_event_date").alias("event_date"),
                      "user_pseudo_id", "session_id").agg(
        F.max(_is("scroll") & (F.col("percent_scrolled") >= 90)).alias("f_scroll"),
        F.max(_is("file_download")).alias("f_download"),
        F.max(_is("video_start")).alias("f_vstart"),
        F.max(_is("video_complete")).alias("f_vcomplete"),
        F.max(_is("click") & (F.col("outbound") == "true")).alias("f_outbound"),
        F.count_if(_is("page_view")).alias("pageviews"),
        (F.sum("engagement_msec") / 1000.0).alias("seconds"))
    flag_cols = ["f_scroll", "f_download", "f_vstart", "f_vcomplete", "f_outbound"]
    sess = sess.select("*", *[F.coalesce(F.col(c), F.lit(False)).cast("int").alias(c + "_i")
                              for c in flag_cols])
    n_flags = sum((F.col(c + "_i") for c in flag_cols[1:]), F.col(flag_cols[0] + "_i"))
    tier = first_match([
        ((n_flags >= 2) | (F.col("seconds") >= 60), "high"),
        ((n_flags >= 1) | (F.col("seconds") >= 15), "medium"),
    ], "low")
    sess = sess.withColumn("engagement_tier", tier)
    agg = sess.groupBy("event_date", "engagement_tier").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.round(F.avg("pageviews"), 2).alias("avg_pageviews_per_session"),
        F.round(F.avg("seconds"), 1).alias("avg_engagement_seconds"),
        F.sum("f_scroll_i").cast("long").alias("scroll_90pct_sessions"),
        F.sum("f_download_i").cast("long").alias("download_sessions"),
        F.sum("f_vstart_i").cast("long").alias("video_start_sessions"),
        F.sum("f_vcomplete_i").cast("long").alias("video_complete_sessions"),
        F.sum("f_outbound_i").cast("long").alias("outbound_click_sessions"))
    return agg


# W9 ------------------------------------------------------------------------

# Referrer domains that mark assistant and messenger traffic, in rule order.
ASSISTANT_REFERRERS = (
    ("ai_chatgpt", ("chatgpt.com", "openai.com")),
    ("ai_perplexity", ("perplexity.ai",)),
    ("ai_gemini", ("gemini.google.com", "bard.google")),
    ("ai_copilot", ("copilot.microsoft",)),
)
MESSENGER_REFERRERS = ("kakao", "band.us", "t.me", "slack", "discord")


def referral_channel(referrer: Column, source: Column, medium: Column) -> Column:
    r = F.lower(F.coalesce(referrer, F.lit("")))

    def any_of(domains):
        cond = None
        for d in domains:
            c = r.contains(d)
            cond = c if cond is None else cond | c
        return cond

    rules = [(any_of(domains), name) for name, domains in ASSISTANT_REFERRERS]
    rules.append(((medium == "(none)") & referrer.isNull(), "direct_or_dark_social"))
    rules.append((any_of(MESSENGER_REFERRERS), "dark_social_messenger"))
    rules.append((source.isNotNull(),
                  F.concat(source, F.lit(" / "), F.coalesce(medium, F.lit("(none)")))))
    return first_match(rules, "unclassified")


def referral_channels(web_events: DataFrame, day=DEFAULT_DAY, until=None) -> DataFrame:
    """Events of one day's shard, or of all shards from ``day`` to ``until``, by assistant,
    messenger, direct and source/medium channel."""
    ev = flatten(filter_shards(web_events, day, until or day)).select(
        F.col("shard_event_date").alias("event_date"),
        referral_channel(F.col("page_referrer"), F.col("param_source"), F.col("param_medium"))
        .alias("traffic_channel"),
        "user_pseudo_id", "session_id", "event_name")
    sess = ev.groupBy("event_date", "traffic_channel", "user_pseudo_id", "session_id").agg(
        F.max(_is("add_to_cart")).alias("atc"), F.max(_is("purchase")).alias("pur"))
    agg = sess.groupBy("event_date", "traffic_channel").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if("atc").alias("add_to_cart_sessions"), F.count_if("pur").alias("purchase_sessions"))
    return agg.withColumn("session_conversion_rate_pct",
                          F.round(pct("purchase_sessions", "sessions"), 2))


# W10, W11 ------------------------------------------------------------------

def _trailing(web_events: DataFrame, as_of, first: int, last: int) -> DataFrame:
    as_of = _d(as_of)
    return flatten(filter_shards(web_events, as_of - dt.timedelta(days=first),
                                 as_of - dt.timedelta(days=last)))


def demographics(web_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Thirty-day KPIs by age, gender, country, region and device."""
    ev = _trailing(web_events, as_of, 30, 1)
    dims = [F.coalesce(F.col(c), F.lit("unknown")).alias(c)
            for c in ("age_bracket", "gender", "country", "region", "device_category")]
    ev = ev.select(F.col("shard_event_date").alias("event_date"), *dims,
                   "user_pseudo_id", "session_id", "event_name", "revenue")
    agg = ev.groupBy("event_date", "age_bracket", "gender", "country", "region",
                     "device_category").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        _count_event("add_to_cart").alias("add_to_carts"),
        _count_event("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("revenue"))), F.lit(0.0)).alias("_rev"))
    return agg.select(
        "event_date", "age_bracket", "gender", "country", "region", "device_category",
        "users", "sessions", "add_to_carts", "purchases",
        F.round("_rev", 2).alias("revenue"),
        F.round(pct("purchases", "users"), 3).alias("cvr_user_pct"),
        F.round(safe_div("_rev", "purchases"), 2).alias("aov"))


def interest_affinity(web_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Thirty-day KPIs for affinity, in-market and life-event audiences, stacked.

    The three audience types are unpivoted per event and aggregated once,
    instead of scanning the events three times.
    """
    ev = _trailing(web_events, as_of, 30, 1)

    def kind(name, col):
        return F.struct(F.lit(name).alias("interest_type"),
                        F.coalesce(F.col(col), F.lit("unknown")).alias("interest_value"))

    ev = ev.select(F.col("shard_event_date").alias("event_date"),
                   "user_pseudo_id", "session_id", "event_name", "revenue",
                   F.inline(F.array(kind("affinity", "affinity"),
                                    kind("in_market", "in_market"),
                                    kind("life_event", "life_event"))))
    agg = ev.groupBy("event_date", "interest_type", "interest_value").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        _count_event("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("revenue"))), F.lit(0.0)).alias("_rev"))
    rev = F.round("_rev", 2)
    return agg.select(
        "event_date", "interest_type", "interest_value", "users", "sessions", "purchases",
        rev.alias("revenue"),
        F.round(pct("purchases", "users"), 3).alias("cvr_user_pct"),
        F.round(safe_div(rev, "purchases"), 2).alias("aov"))


# W12 -----------------------------------------------------------------------

def channel_sessions(web_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Session quality and conversion per day and first-touch channel (60 days)."""
    ev = _trailing(web_events, as_of, 60, 0).filter(F.col("session_id").isNotNull())
    ev = ev.select(F.col("shard_event_date").alias("event_date"),
                   *_first_touch_channel(lower=True),
                   "user_pseudo_id", "session_id", "event_name", "engagement_msec", "revenue")
    keys = ["event_date", "source", "medium", "campaign"]
    sess = ev.groupBy(*keys, "user_pseudo_id", "session_id").agg(
        (F.coalesce(F.sum("engagement_msec"), F.lit(0)) / 1000.0).alias("duration"),
        _count_event("page_view").alias("page_views"),
        _count_event("add_to_cart").alias("add_to_carts"),
        _count_event("begin_checkout").alias("checkouts"),
        _count_event("purchase").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("revenue"))), F.lit(0.0)).alias("revenue"))
    agg = sess.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.avg("duration").alias("avg_session_duration"),
        (F.avg((F.col("page_views") <= 1).cast("double")) * 100).alias("bounce_rate"),
        F.sum("page_views").alias("page_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("checkouts").alias("checkouts"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"))
    return agg.withColumn("cvr_pct", pct("purchases", "sessions"))


# W13 -----------------------------------------------------------------------

SCROLL_MARKS = (10, 25, 50, 75, 90, 100)


def landing_performance(web_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Scroll reach, bounce, quick exit and conversion per landing URL and day."""
    ev = _trailing(web_events, as_of, 60, 0).filter(
        F.col("page_location").isNotNull() & F.col("session_id").isNotNull())
    mark = first_match(
        [(_is(f"{n}% Scroll"), n) for n in (10, 25, 50, 75, 100)]
        + [(_is("scroll") & (F.col("percent_scrolled") == 90), 90)], 0)
    pv = _is("page_view")
    sess = ev.groupBy(F.col("shard_event_date").alias("event_date"),
                      "user_pseudo_id", "session_id").agg(
        F.min(F.when(pv, F.struct(F.col("event_us"), F.col("page_location")))).alias("_first_pv"),
        (F.sum("engagement_msec") / 1000.0).alias("seconds"),
        F.max(mark).alias("max_mark"),
        F.count_if(pv).alias("page_views"),
        _count_event("view_item").alias("pdp_views"),
        _count_event("add_to_cart").alias("add_to_carts"),
        _count_event("begin_checkout").alias("checkouts"),
        _count_event("purchase").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.min("param_content").alias("content"))
    sess = sess.filter(F.col("page_views") > 0).withColumn(
        "landing_url", F.substring_index(F.col("_first_pv.page_location"), "?", 1))
    keys = ["event_date", "landing_url"]
    agg = sess.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.round(F.avg("seconds"), 1).alias("avg_engagement_sec"),
        F.round(F.avg("max_mark"), 1).alias("avg_scroll_pct"),
        F.count_if(F.col("seconds") < 10).alias("quick_exit_sessions"),
        F.count_if(F.col("page_views") <= 1).alias("bounce_sessions"),
        *[F.count_if(F.col("max_mark") >= n).alias(f"scroll_{n}_sessions") for n in SCROLL_MARKS],
        F.sum("pdp_views").alias("pdp_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("checkouts").alias("checkouts"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"))
    # Most frequent content per URL-day, ties to the least value: a second
    # small aggregation over (URL-day, content) counts, joined back.
    top = (sess.filter(F.col("content").isNotNull())
           .groupBy(*keys, "content").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy(*keys).agg(F.min_by("content", F.struct(F.negative("_n"), F.col("content")))
                               .alias("top_utm_content")))
    out = agg.join(top, keys, "left")
    s = F.col("sessions")
    return out.select(
        "event_date", "landing_url",
        F.regexp_extract("landing_url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$", 1)
        .alias("landing_path"),
        "sessions", "users", "avg_engagement_sec", "avg_scroll_pct",
        "quick_exit_sessions", "bounce_sessions",
        *[f"scroll_{n}_sessions" for n in SCROLL_MARKS],
        "pdp_views", "add_to_carts", "checkouts", "purchases", "revenue",
        pct("bounce_sessions", s).alias("bounce_rate_pct"),
        pct("quick_exit_sessions", s).alias("quick_exit_rate_pct"),
        *[pct(f"scroll_{n}_sessions", s).alias(f"reach_{n}_pct") for n in SCROLL_MARKS],
        pct("add_to_carts", s).alias("atc_rate_pct"),
        pct("checkouts", s).alias("checkout_rate_pct"),
        pct("purchases", s).alias("session_cvr_pct"),
        pct("purchases", "add_to_carts").alias("cart_conversion_pct"),
        safe_div("revenue", s).alias("revenue_per_session"),
        safe_div("revenue", "purchases").alias("aov"),
        "top_utm_content")
