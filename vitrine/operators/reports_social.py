"""Report operators over the paid-social marts: period rollups, ad
verdicts and findings, leaderboards, appeal and fatigue dashboards,
audience and placement rankings, the action feed and budget simulation.

Every report covers all ad sets, ads and tags in one job.  Rankings are
partitioned by a report key, or run over tables bounded by a fixed
vocabulary (grades, tags, audiences, placements) or by a top-k limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import AS_OF
from vitrine.functions import div0, first_match, pct0, safe_div
from vitrine.functions.metrics import METRICS


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def last_week(as_of=AS_OF) -> tuple[dt.date, dt.date]:
    a = _d(as_of)
    return a - dt.timedelta(days=7), a - dt.timedelta(days=1)


def week_before(as_of=AS_OF) -> tuple[dt.date, dt.date]:
    a = _d(as_of)
    return a - dt.timedelta(days=14), a - dt.timedelta(days=8)


def _period(df: DataFrame, start, end) -> DataFrame:
    return df.filter(F.col("event_date").between(F.lit(_d(start)), F.lit(_d(end))))


# R12 -----------------------------------------------------------------------

ROLLUP_SUMS = ("impressions", "spend_krw", "clicks", "ga_sessions", "ga_add_to_cart",
               "ga_checkouts", "ga_purchases", "ga_revenue", "meta_purchases",
               "meta_purchase_value")
_LONG_SUMS = ("impressions", "clicks", "ga_sessions", "ga_add_to_cart", "ga_checkouts",
              "ga_purchases", "meta_purchases")


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _rollup_aggs() -> list[Column]:
    return [
        *[F.sum(_z(c)).cast("long" if c in _LONG_SUMS else "double").alias(c) for c in ROLLUP_SUMS],
        F.max(_z("reach")).cast("long").alias("reach"),
        F.sum(_z("frequency") * _z("impressions")).alias("_wf"),
        F.avg(F.coalesce(F.col("ga_avg_engagement_sec"), F.lit(0.0))).alias("avg_engagement_sec"),
    ]


def _rollup_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "frequency": div0("_wf", "impressions"),
        "ctr_pct": pct0("clicks", "impressions"),
        "cpc": div0("spend_krw", "clicks"),
        "cpm": div0(F.col("spend_krw") * 1000, "impressions"),
        "ga_roas": div0("ga_revenue", "spend_krw"),
        "meta_roas": div0("meta_purchase_value", "spend_krw"),
        "ga_cvr_pct": pct0("ga_purchases", "ga_sessions"),
        "ga_cac_krw": safe_div("spend_krw", "ga_purchases"),
    }).drop("_wf")


ROLLUP_COLUMNS = ["level", "ad_id", "adset_name", "impressions", "reach", "spend_krw", "clicks",
                  "ga_sessions", "ga_add_to_cart", "ga_checkouts", "ga_purchases", "ga_revenue",
                  "meta_purchases", "meta_purchase_value", "frequency", "avg_engagement_sec",
                  "ctr_pct", "cpc", "cpm", "ga_roas", "meta_roas", "ga_cvr_pct", "ga_cac_krw"]


def ad_level(creative_mart: DataFrame, start, end) -> DataFrame:
    """Per-ad rollup of one period (the 'ad' level of the period rollup)."""
    rows = _period(creative_mart, start, end)
    ad = rows.groupBy("ad_id").agg(F.min("adset_name").alias("adset_name"), *_rollup_aggs())
    return _rollup_ratios(ad.withColumn("level", F.lit("ad"))).select(*ROLLUP_COLUMNS)


def ad_period_rollup(creative_mart: DataFrame, start=None, end=None, as_of=AS_OF) -> DataFrame:
    """Creative performance per ad, per ad set and in total over a period."""
    if start is None or end is None:
        start, end = last_week(as_of)
    rows = _period(creative_mart, start, end)
    ad = ad_level(creative_mart, start, end)
    adset = _rollup_ratios(rows.groupBy("adset_name").agg(*_rollup_aggs()).select(
        F.lit("adset").alias("level"), F.lit(None).cast("string").alias("ad_id"), "*"))
    total = _rollup_ratios(rows.agg(*_rollup_aggs()).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("ad_id"),
        F.lit(None).cast("string").alias("adset_name"), "*"))
    return ad.unionByName(adset.select(*ROLLUP_COLUMNS)).unionByName(total.select(*ROLLUP_COLUMNS))


# R13 -----------------------------------------------------------------------

def _judged(ads: DataFrame, min_spend: float, min_ads: int, winner_roas: float) -> DataFrame:
    sets = ads.groupBy("adset_name").agg(F.count(F.lit(1)).alias("_n"),
                                         F.max("ga_roas").alias("_best"))
    j = ads.join(sets, "adset_name", "left")
    eligible = (F.col("spend_krw") >= min_spend) & (F.col("_n") >= min_ads)
    win = eligible & (F.col("ga_roas") >= F.col("_best")) & (F.col("ga_roas") >= winner_roas)
    return j.withColumns({"_eligible": eligible, "_winner": win})


def ad_verdicts(creative_mart: DataFrame, as_of=AS_OF, min_spend: float = 10_000,
                min_ads: int = 2, winner_roas: float = 0.5) -> DataFrame:
    """Rebound, declining, winner, loser or monitor per ad in its ad set."""
    cur = _judged(ad_level(creative_mart, *last_week(as_of)), min_spend, min_ads, winner_roas)
    prev = _judged(ad_level(creative_mart, *week_before(as_of)), min_spend, min_ads, winner_roas)
    prev = prev.select("ad_id", F.col("ga_roas").alias("prev_ga_roas"),
                       F.col("_winner").alias("_was"), F.lit(True).alias("_had_prev"))
    j = cur.filter("_eligible").join(prev, "ad_id", "left")
    was = F.coalesce(F.col("_was"), F.lit(False))
    win = F.col("_winner")
    verdict = first_match([
        (win & ~was & F.col("_had_prev").isNotNull(), "rebound"),
        (was & ~win & (F.col("ga_roas") < 0.3), "declining"),
        (win, "winner"),
        ((F.col("spend_krw") > 50_000) & (F.col("ga_roas") < 0.2), "loser"),
    ], "monitor")
    return j.select("adset_name", "ad_id", "spend_krw", "ga_roas", "prev_ga_roas",
                    verdict.alias("verdict"))


# R14 -----------------------------------------------------------------------

def adset_findings(creative_mart: DataFrame, as_of=AS_OF) -> DataFrame:
    """Independent findings per ad set (an ad set can have several):
    ROAS gap between its best and worst ad, stop candidates, leaking ads
    (high CTR, low ROAS), an underfunded best ad, high frequency, and ROAS
    moves of the set and of single ads against the week before."""
    cur = ad_level(creative_mart, *last_week(as_of))
    prev = ad_level(creative_mart, *week_before(as_of)).select(
        "ad_id", F.col("ga_roas").alias("_p_roas"), F.col("spend_krw").alias("_p_spend"))
    sets = cur.groupBy("adset_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("spend_krw").alias("_set_spend"),
        F.sum("ga_revenue").alias("_set_rev"),
        F.min_by("ad_id", F.struct(F.negative("ga_roas"), "ad_id")).alias("_best_ad"),
        F.max("ga_roas").alias("_best_roas"), F.min("ga_roas").alias("_worst_roas"))
    prev_sets = (ad_level(creative_mart, *week_before(as_of)).groupBy("adset_name")
                 .agg(F.sum("spend_krw").alias("_ps"), F.sum("ga_revenue").alias("_pr")))
    j = cur.join(sets, "adset_name").join(prev, "ad_id", "left")
    roas, spend = F.col("ga_roas"), F.col("spend_krw")
    ad_move = safe_div(roas - F.col("_p_roas"), "_p_roas")
    both_pos = (roas > 0) & (F.col("_p_roas") > 0)

    def finding(kind: str, cond: Column, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("finding"), value.cast("double").alias("value")))

    share = div0("spend_krw", "_set_spend")
    per_ad = j.select("adset_name", "ad_id", F.explode(F.array_compact(F.array(
        finding("stop", (F.col("_n") >= 2) & (spend > 50_000) & (roas < 0.2), roas),
        finding("leak", (F.col("ctr_pct") > 3) & (roas < 0.3) & (spend > 30_000), F.col("ctr_pct")),
        finding("underfunded_best", (F.col("ad_id") == F.col("_best_ad")) & (roas > 0.5)
                & (share < 0.4), share * 100),
        finding("high_frequency", (F.col("frequency") > 3) & (spend > 30_000), F.col("frequency")),
        finding("ad_roas_up", both_pos & (ad_move > 0.3) & (spend > 20_000), ad_move * 100),
        finding("ad_roas_down", both_pos & (ad_move < -0.3) & (F.col("_p_spend") > 20_000),
                ad_move * 100),
    ))).alias("f")).select("adset_name", "ad_id", "f.finding", "f.value")
    s = sets.join(prev_sets, "adset_name", "left")
    set_roas = div0("_set_rev", "_set_spend")
    set_move = safe_div(set_roas - div0("_pr", "_ps"), div0("_pr", "_ps"))
    per_set = s.select("adset_name", F.lit(None).cast("string").alias("ad_id"),
                       F.explode(F.array_compact(F.array(
                           finding("roas_gap", (F.col("_n") >= 2) & (F.col("_best_roas") > 0),
                                   F.col("_best_roas") - F.col("_worst_roas")),
                           finding("set_roas_up", set_move > 0.15, set_move * 100),
                           finding("set_roas_down", set_move < -0.15, set_move * 100),
                       ))).alias("f")).select("adset_name", "ad_id", "f.finding", "f.value")
    return per_set.unionByName(per_ad)


# R15 -----------------------------------------------------------------------

def _one_per_ad(creatives: DataFrame) -> DataFrame:
    return creatives.distinct().groupBy("ad_id").agg(
        F.min("ad_name").alias("ad_name"), F.min("body_text").alias("body_text"),
        F.min("image_url").alias("image_url"), F.min("effective_status").alias("effective_status"))


def creative_leaderboard(creative_mart: DataFrame, creatives: DataFrame, as_of=AS_OF,
                         n: int = 24) -> DataFrame:
    """Last week's ads with spend, ranked by platform ROAS (top n)."""
    ads = ad_level(creative_mart, *last_week(as_of)).filter(F.col("spend_krw") > 0)
    ads = ads.withColumn("meta_roas", safe_div("meta_purchase_value", "spend_krw"))
    order = [F.col("meta_roas").desc_nulls_last(), F.col("spend_krw").desc(), F.col("ad_id").asc()]
    top = ads.orderBy(*order).limit(n)
    top = top.join(_one_per_ad(creatives).drop("effective_status"), "ad_id", "left")
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "ad_id", "ad_name", "spend_krw", "meta_roas", "ga_roas", "ctr_pct",
                      "body_text", "image_url")


# R16 -----------------------------------------------------------------------

def appeal_scorecard(appeal_mart: DataFrame, start=None, end=None, as_of=AS_OF,
                     min_spend: float = 10_000) -> DataFrame:
    """Per appeal tag over a period, with best, click-bait and retire marks.

    One row per lexicon tag: the flag computations run over a table bounded
    by the lexicon.
    """
    if start is None or end is None:
        start, end = last_week(as_of)
    rows = _period(appeal_mart, start, end)
    t = rows.groupBy("appeal_tag").agg(
        F.max("creative_count").cast("long").alias("creative_count"),
        F.sum(_z("spend_krw")).cast("double").alias("spend_krw"),
        *[F.sum(_z(c)).cast("long").alias(c) for c in ("impressions", "clicks", "ga_sessions",
                                                        "ga_purchases")],
        F.sum(_z("ga_revenue")).cast("double").alias("ga_revenue"))
    t = t.withColumns({"ctr_pct": pct0("clicks", "impressions"),
                       "ga_roas": div0("ga_revenue", "spend_krw"),
                       "ga_cvr_pct": pct0("ga_purchases", "ga_sessions"),
                       "_elig": F.col("spend_krw") > min_spend})
    el = t.filter("_elig")
    stats = el.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("appeal_tag", F.struct(F.negative("ga_roas"), "appeal_tag")).alias("_b_roas"),
        F.min_by("appeal_tag", F.struct(F.negative("ctr_pct"), "appeal_tag")).alias("_b_ctr"),
        F.min_by("appeal_tag", F.struct(F.negative("ga_cvr_pct"), "appeal_tag")).alias("_b_cvr"),
        F.min_by(F.struct("appeal_tag", "spend_krw", "ga_roas"),
                 F.struct("ga_roas", "appeal_tag")).alias("_worst"),
        F.sort_array(F.collect_list("ctr_pct"), asc=False).alias("_ctrs"))
    t = t.crossJoin(F.broadcast(stats))
    on = F.col("_n") >= 2
    median_ctr = F.get(F.col("_ctrs"), F.floor(F.col("_n") / 2).cast("int"))
    tag = F.col("appeal_tag")
    return t.select(
        "appeal_tag", "creative_count", "spend_krw", "impressions", "clicks", "ga_sessions",
        "ga_purchases", "ga_revenue", "ctr_pct", "ga_roas", "ga_cvr_pct",
        (on & (tag == F.col("_b_roas"))).alias("best_roas"),
        (on & (tag == F.col("_b_ctr"))).alias("best_ctr"),
        (on & (tag == F.col("_b_cvr"))).alias("best_cvr"),
        F.coalesce(on & F.col("_elig") & (F.col("ctr_pct") > median_ctr) & (F.col("ga_roas") < 0.3),
                   F.lit(False)).alias("clickbait"),
        F.coalesce(on & (tag == F.col("_worst.appeal_tag")) & (F.col("_worst.spend_krw") > 50_000)
                   & (F.col("_worst.ga_roas") < 0.2), F.lit(False)).alias("retire"))


FORMAT_SUMS = {"impressions": "long", "spend_krw": "double", "clicks": "long", "meta_purchases": "long",
               "meta_purchase_value": "double", "ga_sessions": "long", "ga_add_to_cart": "long",
               "ga_purchases": "long", "ga_revenue": "double"}


def appeal_by_format(appeal_mart: DataFrame, start=None, end=None, as_of=AS_OF) -> DataFrame:
    """Each appeal tag by creative format over a period, with ratios from the sums."""
    if start is None or end is None:
        start, end = last_week(as_of)
    t = _period(appeal_mart, start, end).groupBy("appeal_tag", "creative_type").agg(
        F.max("creative_count").cast("long").alias("creative_count"),
        *[F.sum(_z(c)).cast(kind).alias(c) for c, kind in FORMAT_SUMS.items()])
    return t.select("*", METRICS["ctr_pct"].value().alias("ctr_pct"), METRICS["cpc"].value().alias("cpc_krw"),
                    METRICS["cpm"].value().alias("cpm_krw"), METRICS["meta_roas"].value().alias("meta_roas"),
                    METRICS["roas"].value().alias("ga_roas"), METRICS["ga_cvr_pct"].value().alias("ga_cvr_pct"),
                    safe_div("spend_krw", "ga_purchases").alias("ga_cac_krw"))


# R17 -----------------------------------------------------------------------

FATIGUE_GRADES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "HEALTHY", "NO_SPEND")
SCORE_LABELS = ("0-19", "20-39", "40-59", "60-79", "80-100")


def fatigue_grade_summary(fatigue_mart: DataFrame) -> DataFrame:
    """Ads, lifetime spend and recent spend per dashboard grade."""
    spark = fatigue_mart.sparkSession
    g = F.col("fatigue_grade")
    folded = F.when(g.isNull(), "HEALTHY").when(g == "INSUFFICIENT", "NO_SPEND").otherwise(g)
    agg = fatigue_mart.groupBy(folded.alias("grade")).agg(
        F.count(F.lit(1)).alias("ads"), F.sum("life_spend").alias("life_spend"),
        F.sum("recent_spend").alias("recent_spend"))
    grades = spark.createDataFrame([(x, i) for i, x in enumerate(FATIGUE_GRADES)], "grade string, _o int")
    return (F.broadcast(grades).join(agg, "grade", "left").orderBy("_o")
            .select("grade", F.coalesce("ads", F.lit(0)).cast("long").alias("ads"),
                    F.coalesce("life_spend", F.lit(0.0)).alias("life_spend"),
                    F.coalesce("recent_spend", F.lit(0.0)).alias("recent_spend")))


def fatigue_score_histogram(fatigue_mart: DataFrame) -> DataFrame:
    """Ads per 20-point fatigue-score bucket (five buckets, all present)."""
    spark = fatigue_mart.sparkSession
    bucket = F.least(F.floor(F.coalesce(F.col("fatigue_score"), F.lit(0)) / 20), F.lit(4)).cast("long")
    agg = fatigue_mart.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("ads"))
    buckets = spark.createDataFrame([(i, lab) for i, lab in enumerate(SCORE_LABELS)],
                                    "bucket long, label string")
    return (F.broadcast(buckets).join(agg, "bucket", "left").orderBy("bucket")
            .select("bucket", "label", F.coalesce("ads", F.lit(0)).cast("long").alias("ads")))


def fatigue_decliners(fatigue_mart: DataFrame, top: int = 3, min_recent_spend: float = 50_000) -> DataFrame:
    """Top critical scores, sharpest CTR drops and CPC rises."""
    spent = F.col("recent_spend") > min_recent_spend
    lists = [
        ("critical", F.col("fatigue_grade") == "CRITICAL", F.col("fatigue_score").cast("double"), True),
        ("ctr_drop", (F.col("ctr_change_pct") <= -40) & spent, F.col("ctr_change_pct"), False),
        ("cpc_rise", (F.col("cpc_change_pct") >= 50) & spent, F.col("cpc_change_pct"), True),
    ]
    out = None
    for name, cond, value, desc in lists:
        rows = fatigue_mart.filter(F.coalesce(cond, F.lit(False)) & value.isNotNull()) \
            .withColumn("value", value)
        order = [F.col("value").desc() if desc else F.col("value").asc(), F.col("ad_id").asc()]
        part = rows.orderBy(*order).limit(top)
        part = part.select(F.lit(name).alias("list"),
                           F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                           "ad_id", "ad_name", "value", "recent_spend")
        out = part if out is None else out.unionByName(part)
    return out


def fatigue_actions(fatigue_mart: DataFrame, top: int = 15) -> DataFrame:
    """The most fatigued ads with a replace / rotate / monitor / keep action."""
    g = F.col("fatigue_grade")
    action = first_match([(g.isin("CRITICAL", "HIGH"), "replace"), (g == "MEDIUM", "rotate"),
                          (g == "LOW", "monitor")], "keep")
    order = [F.coalesce(F.col("fatigue_score"), F.lit(0)).desc(), F.col("ad_id").asc()]
    part = fatigue_mart.orderBy(*order).limit(top)
    return part.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       "ad_id", "ad_name", "fatigue_grade", "fatigue_score", action.alias("action"))


def fatigue_summary(fatigue_mart: DataFrame) -> DataFrame:
    """The fatigue dashboard as one long table of sections."""
    s, n, d = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("double")
    grades = fatigue_grade_summary(fatigue_mart).select(
        F.lit("grade").alias("section"), F.col("grade").alias("label"), n.alias("rank"),
        s.alias("ad_id"), F.col("ads").cast("double").alias("value"),
        F.col("recent_spend").alias("spend"))
    hist = fatigue_score_histogram(fatigue_mart).select(
        F.lit("score_bucket").alias("section"), F.col("label"), F.col("bucket").alias("rank"),
        s.alias("ad_id"), F.col("ads").cast("double").alias("value"), d.alias("spend"))
    dec = fatigue_decliners(fatigue_mart).select(
        F.col("list").alias("section"), F.col("ad_name").alias("label"), "rank", "ad_id", "value",
        F.col("recent_spend").alias("spend"))
    acts = fatigue_actions(fatigue_mart).select(
        F.lit("action").alias("section"), F.col("action").alias("label"), "rank", "ad_id",
        F.col("fatigue_score").cast("double").alias("value"), d.alias("spend"))
    return grades.unionByName(hist).unionByName(dec).unionByName(acts)


# R18, R20, R21 ---------------------------------------------------------------

def _segments(demo_mart: DataFrame, placement_mart: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    lw = last_week(as_of)
    demo = _period(demo_mart, *lw).groupBy("age_bracket", "gender").agg(
        F.sum(_z("spend_krw")).cast("double").alias("spend_krw"),
        F.sum(_z("revenue")).cast("double").alias("revenue"),
        F.sum(_z("purchases")).cast("long").alias("purchases"))
    place = _period(placement_mart, *lw).groupBy("placement").agg(
        F.sum(_z("spend_krw")).cast("double").alias("spend_krw"),
        F.sum(_z("revenue")).cast("double").alias("revenue"),
        F.sum(_z("purchases")).cast("long").alias("purchases"))
    return demo, place


def best_segments(demo_mart: DataFrame, placement_mart: DataFrame, as_of=AS_OF) -> DataFrame:
    """Last week's age-gender audiences and placements ranked by platform ROAS."""
    demo, place = _segments(demo_mart, placement_mart, as_of)
    rows = demo.filter(F.col("spend_krw") >= 5_000).select(
        F.lit("age_gender").alias("kind"),
        F.concat_ws(" ", "age_bracket", "gender").alias("segment"), "spend_krw", "revenue", "purchases"
    ).unionByName(place.filter((F.col("spend_krw") >= 3_000)
                               & (F.col("placement") != "unknown - unknown")).select(
        F.lit("placement").alias("kind"), F.col("placement").alias("segment"), "spend_krw",
        "revenue", "purchases"))
    rows = rows.withColumn("roas", safe_div("revenue", "spend_krw"))
    # Partitioned by kind; each kind is bounded by its audience or placement list.
    w = Window.partitionBy("kind").orderBy(F.col("roas").desc_nulls_last(),
                                           F.col("spend_krw").desc(), F.col("segment").asc())
    return rows.select("kind", "segment", F.row_number().over(w).cast("long").alias("rank"),
                       "spend_krw", "revenue", "purchases", "roas")


def reallocate_budget(placement_mart: DataFrame, as_of=AS_OF) -> DataFrame:
    """Move last week's budget from excluded and cut placements to boosted
    ones and project the revenue (the net saving may be negative)."""
    lw = last_week(as_of)
    p = (_period(placement_mart, *lw).groupBy("placement").agg(
        F.sum(_z("spend_krw")).cast("double").alias("spend"),
        F.sum(_z("revenue")).cast("double").alias("revenue"),
        F.sum(_z("purchases")).cast("long").alias("purchases"))
         .filter(~F.col("placement").contains("unknown")))
    p = p.withColumn("roas", div0("revenue", "spend"))
    spend, roas, pur = F.col("spend"), F.col("roas"), F.col("purchases")
    action = first_match([
        ((spend >= 5_000) & (pur == 0) & (roas < 0.1), "exclude"),
        ((spend >= 5_000) & (roas < 0.3) & (pur <= 1), "cut"),
        ((spend >= 100_000) & (roas >= 0.6) & (pur >= 3), "boost")], "hold")
    p = p.withColumn("action", action)
    factor = first_match([(F.col("action") == "exclude", 0.0), (F.col("action") == "cut", 0.5),
                          (F.col("action") == "boost", 1.2)], 1.0)
    p = p.withColumn("factor", factor.cast("double"))
    totals = p.agg(F.sum(spend - spend * F.col("factor")).alias("_saving"),
                   F.count_if(F.col("action") == "boost").alias("_boosted"))
    p = p.crossJoin(F.broadcast(totals))
    share = div0("_saving", "_boosted")
    boosted = F.col("action") == "boost"
    new_spend = F.when(boosted, spend * F.col("factor") + share).otherwise(spend * F.col("factor"))
    new_rev = F.when(boosted, 1.2 * F.col("revenue") + 0.9 * F.col("revenue") * share / spend) \
        .otherwise(F.col("revenue") * F.col("factor"))
    p = p.withColumns({"new_spend": new_spend, "new_revenue": new_rev})
    return p.select("placement", "spend", "revenue", "purchases", "roas", "action", "factor",
                    "new_spend", "new_revenue", div0("new_revenue", "new_spend").alias("new_roas"))


def audience_proposals(demo_mart: DataFrame, as_of=AS_OF, top: int = 10) -> DataFrame:
    """Top known age-gender audiences of last week with a proposal."""
    rows = (_period(demo_mart, *last_week(as_of))
            .filter((F.col("age_bracket") != "unknown") & (F.col("gender") != "unknown"))
            .groupBy("age_bracket", "gender").agg(
                F.sum(_z("spend_krw")).cast("double").alias("spend"),
                F.sum(_z("revenue")).cast("double").alias("revenue"),
                F.sum(_z("purchases")).cast("long").alias("purchases")))
    rows = rows.withColumn("roas", div0("revenue", "spend")).filter(F.col("spend") >= 5_000)
    # One row per audience cell: bounded by the age and gender lists.
    w = Window.orderBy(F.col("roas").desc(), F.col("spend").desc(), "age_bracket", "gender")
    rows = rows.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= top)
    roas = F.col("roas")
    return rows.select("age_bracket", "gender", "rank", "spend", "revenue", "purchases", "roas",
                       first_match([(roas >= 1, "expand"), (roas >= 0.6, "hold")], "split")
                       .alias("proposal"), (roas >= 0.8).alias("seed"))


# R11 -----------------------------------------------------------------------

OVERVIEW_METRICS = ("spend_krw", "impressions", "ctr_pct", "meta_purchases", "meta_roas")


def ad_overview(creative_mart: DataFrame, creatives: DataFrame, as_of=AS_OF) -> DataFrame:
    """The paid-social home view in one long table: last week against the
    week before per headline metric, the daily trend of last week, and the
    active ads with their last-week metrics."""
    cur = ad_period_rollup(creative_mart, *last_week(as_of)).filter("level = 'total'")
    prev = ad_period_rollup(creative_mart, *week_before(as_of)).filter("level = 'total'")
    cur_l = cur.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                   F.col(m).cast("double").alias("value"))
                                          for m in OVERVIEW_METRICS])))
    prev_l = prev.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                     F.col(m).cast("double").alias("previous_value"))
                                            for m in OVERVIEW_METRICS])))
    s, d = F.lit(None).cast("string"), F.lit(None).cast("date")
    kpis = cur_l.join(prev_l, "metric", "full").select(
        F.lit("kpi").alias("section"), d.alias("event_date"), s.alias("ad_id"), "metric",
        "value", "previous_value",
        (safe_div(F.col("value") - F.col("previous_value"), F.abs(F.col("previous_value"))) * 100)
        .alias("change_pct"))
    daily = (_period(creative_mart, *last_week(as_of)).groupBy("event_date").agg(
        F.sum(_z("spend_krw")).cast("double").alias("spend_krw"),
        F.sum(_z("impressions")).cast("double").alias("impressions"),
        F.sum(_z("clicks")).alias("_c"), F.sum(_z("meta_purchases")).cast("double").alias("meta_purchases"),
        F.sum(_z("meta_purchase_value")).alias("_v")))
    daily = daily.withColumns({"ctr_pct": pct0("_c", "impressions"),
                               "meta_roas": div0("_v", "spend_krw")})
    trend = daily.select("event_date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in OVERVIEW_METRICS]))).select(
        F.lit("trend").alias("section"), "event_date", s.alias("ad_id"), "metric", "value",
        F.lit(None).cast("double").alias("previous_value"),
        F.lit(None).cast("double").alias("change_pct"))
    active = _one_per_ad(creatives).filter(F.col("effective_status") == "ACTIVE").select("ad_id")
    ads = active.join(ad_level(creative_mart, *last_week(as_of)), "ad_id", "left")
    ads = ads.withColumn("meta_roas", div0("meta_purchase_value", "spend_krw"))
    ad_rows = ads.select("ad_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), _z(m).cast("double").alias("value"))
        for m in OVERVIEW_METRICS]))).select(
        F.lit("active_ad").alias("section"), d.alias("event_date"), "ad_id", "metric", "value",
        F.lit(None).cast("double").alias("previous_value"),
        F.lit(None).cast("double").alias("change_pct"))
    return kpis.unionByName(trend).unionByName(ad_rows)


# R19 -----------------------------------------------------------------------

def action_feed(placement_mart: DataFrame, demo_mart: DataFrame, fatigue_mart: DataFrame,
                appeal_mart: DataFrame, creative_mart: DataFrame, creatives: DataFrame,
                as_of=AS_OF) -> DataFrame:
    """Six independent recommendation rules on last week's platform figures, sorted by
    severity: 0 bad (exclude a placement, replace a fatigued creative), 1 warning (check the
    landing page of an expensive active ad that does not convert), 2 information (expand the
    best classified appeal tag), 3 good (raise a placement, expand an age group)."""
    demo, place = _segments(demo_mart, placement_mart, as_of)
    place = place.withColumn("roas", div0("revenue", "spend_krw"))

    def item(df, severity, rule, target, metric, value, cond):
        return df.filter(cond).select(F.lit(severity).cast("long").alias("severity"),
                                      F.lit(rule).alias("rule"), target.alias("target"),
                                      F.lit(metric).alias("metric"), value.cast("double").alias("value"))

    age = (demo.groupBy("age_bracket").agg(F.sum("spend_krw").alias("spend_krw"),
                                           F.sum("revenue").alias("revenue"))
           .withColumn("roas", div0("revenue", "spend_krw")))
    tags = (_period(appeal_mart, *last_week(as_of)).filter(F.col("appeal_tag") != "unclassified")
            .groupBy("appeal_tag").agg(*[F.sum(_z(c)).alias(c) for c in (
                "spend_krw", "meta_purchases", "meta_purchase_value")])
            .withColumn("roas", div0("meta_purchase_value", "spend_krw")))
    best_tag = tags.filter((F.col("spend_krw") >= 50_000) & (F.col("meta_purchases") >= 2)) \
        .orderBy(F.col("roas").desc(), F.col("appeal_tag").asc()).limit(1)
    active = _one_per_ad(creatives).filter(F.col("effective_status") == "ACTIVE").select("ad_id")
    ads = ad_level(creative_mart, *last_week(as_of)).join(active, "ad_id") \
        .withColumn("roas", div0("meta_purchase_value", "spend_krw"))
    items = [
        item(place, 0, "exclude_placement", F.col("placement"), "roas", F.col("roas"),
             (F.col("spend_krw") >= 5_000) & (F.col("roas") < 0.2) & (F.col("purchases") == 0)),
        item(place, 3, "raise_placement", F.col("placement"), "roas", F.col("roas"),
             (F.col("spend_krw") >= 100_000) & (F.col("roas") >= 0.5) & (F.col("purchases") >= 3)),
        item(age, 3, "expand_age_group", F.col("age_bracket"), "roas", F.col("roas"),
             (F.col("spend_krw") >= 10_000) & (F.col("roas") >= 0.8)),
        item(fatigue_mart, 0, "replace_creative", F.col("ad_id"), "fatigue_score",
             F.col("fatigue_score"),
             F.col("fatigue_grade").isin("HIGH", "CRITICAL") | (F.col("signal_count") >= 3)),
        item(best_tag, 2, "expand_appeal_tag", F.col("appeal_tag"), "roas", F.col("roas"),
             F.lit(True)),
        item(ads, 1, "check_landing_page", F.col("ad_id"), "ctr_pct", F.col("ctr_pct"),
             (F.col("spend_krw") >= 100_000) & (F.col("roas") < 1) & (F.col("ctr_pct") >= 3)),
    ]
    out = items[0]
    for part in items[1:]:
        out = out.unionByName(part)
    return out.orderBy("severity", "rule", "target")
