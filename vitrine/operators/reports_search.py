"""Report operators over the search-ad marts: campaign rollups and
leaderboards, diagnoses, pair comparisons, keyword segments, action plans,
risks, digests, weekday efficiency and keyword movers.

All of them cover every campaign or keyword in one job.  Lists are ranked
per list (a window partitioned by the list name) and capped only where a
top-k list is the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import div0, first_match, pct0, safe_div


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


# R24 -----------------------------------------------------------------------

def campaign_rollup(search_mart: DataFrame, top_in_type: int = 5) -> DataFrame:
    """Totals, ratios and active days per campaign, with its revenue rank in its type."""
    rows = search_mart.filter((F.col("grain") == "campaign") & F.col("campaign_name").isNotNull()
                              & (F.col("campaign_name") != ""))
    agg = rows.groupBy("campaign_name").agg(
        F.min("campaign_type").alias("campaign_type"),
        F.sum(_z("cost_krw")).cast("double").alias("cost"),
        F.sum(_z("revenue")).cast("double").alias("revenue"),
        F.sum(_z("conversions")).cast("long").alias("conversions"),
        F.sum(_z("clicks")).cast("long").alias("clicks"),
        F.sum(_z("impressions")).cast("long").alias("impressions"),
        F.count_distinct("event_date").cast("long").alias("active_days"))
    agg = agg.withColumns({
        "ctr": pct0("clicks", "impressions"), "cpc": div0("cost", "clicks"),
        "cvr": pct0("conversions", "clicks"), "cpa": div0("cost", "conversions"),
        "roas": div0("revenue", "cost")})
    w = Window.partitionBy("campaign_type").orderBy(F.col("revenue").desc(), F.col("campaign_name"))
    agg = agg.withColumn("type_rank", F.row_number().over(w).cast("long"))
    return agg.withColumn("top_in_type", F.col("type_rank") <= top_in_type)


# R25 -----------------------------------------------------------------------

def _board(df: DataFrame, name: str, cond: Column, metric: str, desc: bool, n: int) -> DataFrame:
    order = [F.col(metric).desc() if desc else F.col(metric).asc(), F.col("campaign_name").asc()]
    part = df.filter(cond).orderBy(*order).limit(n)
    return part.select(F.lit(name).alias("board"),
                       F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       "campaign_name", F.col(metric).alias("value"), "cost", "roas")


def campaign_leaderboards(rollup: DataFrame) -> DataFrame:
    """Best ROAS, highest CPC, lowest and highest conversion rate."""
    c = F.col
    return (_board(rollup, "top_roas", c("cost") > 5_000, "roas", True, 10)
            .unionByName(_board(rollup, "high_cpc", (c("cost") > 3_000) & (c("cpc") > 2_000),
                                "cpc", True, 10))
            .unionByName(_board(rollup, "low_cvr", c("clicks") > 50, "cvr", False, 10))
            .unionByName(_board(rollup, "high_cvr", c("clicks") > 50, "cvr", True, 5)))


# R26 -----------------------------------------------------------------------

def diagnose_campaigns(search_mart: DataFrame, keyword_mart: DataFrame,
                       move: float = 15.0) -> DataFrame:
    """Each campaign's last seven observed dates against the seven before:
    revenue move, the metric moves behind it, dead or star keywords and an
    action (scale / hold / fix)."""
    daily = (search_mart.filter(F.col("grain") == "campaign")
             .groupBy("campaign_name", "event_date").agg(
                 F.sum(_z("cost_krw")).alias("cost"), F.sum(_z("revenue")).alias("rev"),
                 F.sum(_z("impressions")).alias("imp"), F.sum(_z("clicks")).alias("clk"),
                 F.sum(_z("conversions")).alias("conv")))
    # Partitioned by campaign; each partition holds one row per observed date.
    w = Window.partitionBy("campaign_name").orderBy(F.col("event_date").desc())
    daily = daily.withColumn("_r", F.dense_rank().over(w))
    recent, prev = F.col("_r") <= 7, F.col("_r").between(8, 14)

    def s(col, cond):
        return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0)))

    p = daily.groupBy("campaign_name").agg(
        *[s(c, recent).alias(f"r_{c}") for c in ("cost", "rev", "imp", "clk", "conv")],
        *[s(c, prev).alias(f"p_{c}") for c in ("cost", "rev", "imp", "clk", "conv")])

    def chg(cur, base):
        return safe_div(cur - base, base) * 100

    r_cpc, p_cpc = div0("r_cost", "r_clk"), div0("p_cost", "p_clk")
    r_ctr, p_ctr = pct0("r_clk", "r_imp"), pct0("p_clk", "p_imp")
    r_cvr, p_cvr = pct0("r_conv", "r_clk"), pct0("p_conv", "p_clk")
    p = p.select("campaign_name", F.col("r_rev").alias("recent_revenue"),
                 F.col("p_rev").alias("previous_revenue"),
                 chg(F.col("r_rev"), F.col("p_rev")).alias("revenue_change_pct"),
                 chg(F.col("r_cost"), F.col("p_cost")).alias("cost_change_pct"),
                 chg(F.col("r_imp"), F.col("p_imp")).alias("impressions_change_pct"),
                 chg(r_cpc, p_cpc).alias("cpc_change_pct"), chg(r_ctr, p_ctr).alias("ctr_change_pct"),
                 chg(r_cvr, p_cvr).alias("cvr_change_pct"))
    kw = keyword_mart.groupBy("campaign_name").agg(
        F.count_if((F.col("roas_30d") < 1) & (F.col("cost_30d") > 3_000)).alias("dead_keywords"),
        F.count_if(F.col("roas_30d") >= 5).alias("star_keywords"))
    p = p.join(kw, "campaign_name", "left").fillna(0, ["dead_keywords", "star_keywords"])
    rv, im, cpc, ctr, cvr = (F.col(c) for c in ("revenue_change_pct", "impressions_change_pct",
                                                 "cpc_change_pct", "ctr_change_pct", "cvr_change_pct"))
    down, up = rv < -5, rv > 5

    def cause(name, cond):
        return F.when(cond, F.lit(name))

    causes = F.array_compact(F.array(
        *(cause(f"{name}_{way}", down & past) for name, change in
          (("impressions", im), ("cpc", cpc), ("ctr", ctr), ("cvr", cvr))
          for way, past in (("up", change > move), ("down", change < -move))),
        cause("dead_keywords", down & (F.col("dead_keywords") > 0)),
        cause("impressions_up", up & (im > move)), cause("cvr_up", up & (cvr > move)),
        cause("cpc_down", up & (cpc < -10)), cause("star_keywords", up & (F.col("star_keywords") > 0))))
    action = first_match([(rv > 10, "SCALE"), (rv < -10, "FIX")], "HOLD")
    return p.withColumns({"causes": causes, "action": action})


# R27 -----------------------------------------------------------------------

PAIR_METRICS = ("cost", "revenue", "roas", "impressions", "clicks", "ctr", "cpc", "conversions", "cvr")


def default_pairs(rollup: DataFrame) -> DataFrame:
    """Per campaign type, its two highest-cost campaigns (a the higher)."""
    w = Window.partitionBy("campaign_type").orderBy(F.col("cost").desc(), F.col("campaign_name"))
    r = rollup.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    return (r.groupBy("campaign_type")
            .agg(F.min_by("campaign_name", "_r").alias("campaign_a"),
                 F.max_by("campaign_name", "_r").alias("campaign_b"), F.count(F.lit(1)).alias("_n"))
            .filter("_n = 2").select("campaign_a", "campaign_b"))


def compare_campaigns(rollup: DataFrame, pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Pairs of campaigns on nine metrics, and the gain of moving 30% of
    the weaker one's budget to the stronger."""
    spark = rollup.sparkSession
    pair_df = (default_pairs(rollup) if pairs is None
               else spark.createDataFrame(list(pairs), "campaign_a string, campaign_b string"))
    a = rollup.select(F.col("campaign_name").alias("campaign_a"),
                      *[F.col(m).cast("double").alias(f"a_{m}") for m in PAIR_METRICS])
    b = rollup.select(F.col("campaign_name").alias("campaign_b"),
                      *[F.col(m).cast("double").alias(f"b_{m}") for m in PAIR_METRICS])
    j = pair_df.join(a, "campaign_a").join(b, "campaign_b")
    long = j.select("campaign_a", "campaign_b", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"a_{m}").alias("a_value"),
                 F.col(f"b_{m}").alias("b_value")) for m in PAIR_METRICS])))
    av, bv = F.col("a_value"), F.col("b_value")
    lower_better = F.col("metric") == "cpc"
    winner = (F.when(av == bv, F.lit(None).cast("string"))
              .when(lower_better, F.when(av < bv, "a").otherwise("b"))
              .otherwise(F.when(av > bv, "a").otherwise("b")))
    long = long.withColumns({"winner": winner, "gain": F.lit(None).cast("double")})
    ra, rb = F.col("a_roas"), F.col("b_roas")
    realloc = j.select(
        "campaign_a", "campaign_b", F.lit("reallocation").alias("metric"),
        ra.alias("a_value"), rb.alias("b_value"),
        F.when(ra > rb, "a").otherwise("b").alias("winner"),
        F.when(ra > rb, 0.3 * F.col("b_cost") * (ra - rb))
        .otherwise(0.3 * F.col("a_cost") * (rb - ra)).alias("gain"))
    return long.unionByName(realloc)


# R28, R29 -------------------------------------------------------------------

def _kw(keyword_mart: DataFrame) -> DataFrame:
    rows = keyword_mart.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    return rows.select("brand", "campaign_name", "adgroup_name", "keyword",
                       *[_z(c).cast("double").alias(c) for c in ("cost_30d", "revenue_30d",
                                                                 "roas_30d", "cpc_30d",
                                                                 "cvr_pct_30d")],
                       *[_z(c).cast("long").alias(c) for c in ("conversions_30d", "clicks_30d")])


def keyword_segments(keyword_mart: DataFrame, n: int = 15) -> DataFrame:
    """Star, healthy, dead, losing, high-CPC and low-CVR keyword lists."""
    k = _kw(keyword_mart)
    roas, cost = F.col("roas_30d"), F.col("cost_30d")

    def seg(name, cond, by):
        return F.when(cond, F.struct(F.lit(name).alias("segment"), F.col(by).alias("_by")))

    rows = k.select("*", F.explode(F.array_compact(F.array(
        seg("star", (roas >= 5) & (F.col("conversions_30d") >= 2), "revenue_30d"),
        seg("healthy", (roas >= 2) & (roas < 5), "revenue_30d"),
        seg("dead", (cost > 3_000) & (roas < 1), "cost_30d"),
        seg("losing", (cost > 3_000) & (roas >= 1) & (roas < 2), "cost_30d"),
        seg("high_cpc", (F.col("cpc_30d") > 3_000) & (roas < 3), "cost_30d"),
        seg("low_cvr", (F.col("clicks_30d") > 50) & (F.col("cvr_pct_30d") < 2), "cost_30d"),
    ))).alias("s")).select("*", "s.segment", "s._by")
    w = Window.partitionBy("segment").orderBy(F.col("_by").desc(), "keyword", "brand",
                                              "campaign_name", "adgroup_name")
    rows = rows.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= n)
    return rows.select("segment", "rank", "brand", "campaign_name", "adgroup_name", "keyword",
                       "cost_30d", "revenue_30d", "roas_30d", "conversions_30d")


def keyword_reallocation(keyword_mart: DataFrame) -> DataFrame:
    """Revenue projected from moving dead keywords' spend to stars."""
    k = _kw(keyword_mart)
    roas, cost = F.col("roas_30d"), F.col("cost_30d")
    dead = (cost > 3_000) & (roas < 1)
    star = (roas >= 5) & (F.col("conversions_30d") >= 2)
    one = k.agg(F.count_if(dead).alias("dead_keywords"), F.count_if(star).alias("star_keywords"),
                F.coalesce(F.sum(F.when(dead, cost)), F.lit(0.0)).alias("wasted_cost"),
                F.coalesce(F.avg(F.when(star, roas)), F.lit(0.0)).alias("mean_star_roas"),
                F.coalesce(F.sum(F.when(star, F.col("revenue_30d"))), F.lit(0.0)).alias("star_revenue"))
    proj = F.col("wasted_cost") * F.col("mean_star_roas")
    base = F.when(F.col("star_revenue") == 0, F.lit(1.0)).otherwise(F.col("star_revenue"))
    return one.select("dead_keywords", "star_keywords", "wasted_cost", "mean_star_roas",
                      proj.alias("projected_revenue"), "star_revenue",
                      (proj / base * 100).alias("uplift_pct"))


# R30, R31 -------------------------------------------------------------------

def _latest_day(daily_mart: DataFrame) -> DataFrame:
    return daily_mart.orderBy(F.col("event_date").desc()).limit(1)


def _type_ranking(search_mart: DataFrame) -> DataFrame:
    t = (search_mart.filter(F.col("grain") == "campaign").groupBy("campaign_type")
         .agg(F.sum(_z("revenue")).alias("rev"), F.sum(_z("cost_krw")).alias("cost"))
         .withColumn("roas", div0("rev", "cost")))
    # One row per campaign type: a bounded table.
    w = Window.orderBy(F.col("roas").desc(), "campaign_type")
    return t.withColumn("_r", F.row_number().over(w))


def _item(df: DataFrame, kind: str, target: Column, value: Column, cond: Column = None) -> DataFrame:
    if cond is not None:
        df = df.filter(cond)
    return df.select(F.lit(kind).alias("item"), target.cast("string").alias("target"),
                     value.cast("double").alias("value"))


def search_action_plan(search_mart: DataFrame, keyword_mart: DataFrame,
                       daily_mart: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Independent action items: drop dead keywords, scale stars 3–5×, cut
    losing bids, low latest ROAS, a campaign whose cost rose over 30%, and
    a campaign type whose ROAS beats the next one by 1.3×."""
    k = _kw(keyword_mart)
    roas, cost = F.col("roas_30d"), F.col("cost_30d")
    latest = _latest_day(daily_mart)
    types = _type_ranking(search_mart)
    top2 = types.filter(F.col("_r") <= 2).agg(
        F.max_by("campaign_type", F.when(F.col("_r") == 1, 1)).alias("best"),
        F.max(F.when(F.col("_r") == 1, F.col("roas"))).alias("r1"),
        F.max(F.when(F.col("_r") == 2, F.col("roas"))).alias("r2"))
    parts = [
        _item(k, "drop_dead_keyword", F.col("keyword"), cost, (cost > 3_000) & (roas < 1)),
        _item(k, "scale_star_keyword", F.col("keyword"), roas,
              (roas >= 5) & (F.col("conversions_30d") >= 2)),
        _item(k, "cut_losing_bid", F.col("keyword"), roas, (cost > 3_000) & (roas >= 1) & (roas < 2)),
        _item(latest, "low_roas", F.col("event_date"), F.col("roas"),
              (F.col("roas") > 0) & (F.col("roas") < 2)),
        _item(diagnosis, "cost_rising", F.col("campaign_name"), F.col("cost_change_pct"),
              F.col("cost_change_pct") > 30),
        _item(top2, "dominant_type", F.col("best"), F.col("r1"),
              F.col("r2").isNotNull() & (F.col("r1") > 1.3 * F.col("r2"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_risks(search_mart: DataFrame, keyword_mart: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """Independent risk flags: daily revenue drop, dead-spend share,
    revenue concentration, low ROAS, cost outpacing revenue, costly clicks."""
    k = _kw(keyword_mart)
    latest = _latest_day(daily_mart)
    roas, cost = F.col("roas_30d"), F.col("cost_30d")
    dead_share = k.agg((div0(F.sum(F.when((cost > 3_000) & (roas < 1), cost)), F.sum(cost)) * 100)
                       .alias("v"))
    camp = (search_mart.filter(F.col("grain") == "campaign").groupBy("campaign_name")
            .agg(F.sum(_z("revenue")).alias("rev")))
    total = camp.agg(F.sum("rev").alias("_t"))
    conc = camp.crossJoin(F.broadcast(total)).withColumn("share", pct0("rev", "_t"))
    parts = [
        _item(latest, "revenue_drop", F.col("event_date"), F.col("rev_dod_pct"),
              F.col("rev_dod_pct") < -20),
        _item(dead_share, "dead_spend_share", F.lit("keywords"), F.col("v"), F.col("v") > 15),
        _item(conc, "revenue_concentration", F.col("campaign_name"), F.col("share"),
              F.col("share") > 50),
        _item(latest, "low_roas", F.col("event_date"), F.col("roas"),
              (F.col("roas") > 0) & (F.col("roas") < 2)),
        _item(latest, "cost_outpacing_revenue", F.col("event_date"), F.col("cost_dod_pct"),
              (F.col("cost_dod_pct") > 30)
              & (F.col("cost_dod_pct") > F.coalesce(F.col("rev_dod_pct"), F.lit(0.0)))),
        _item(campaign_rollup(search_mart), "costly_clicks", F.col("campaign_name"), F.col("cpc"),
              (F.col("cpc") > 5_000) & (F.col("roas") < 2)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# R32 -----------------------------------------------------------------------

def weekly_digest(daily_mart: DataFrame, search_mart: DataFrame, keyword_mart: DataFrame) -> DataFrame:
    """The weekly digest as one long table: latest day, last seven rows
    against the seven before with revenue and ROAS bands, decline causes,
    and campaigns in sharp decline."""
    # One row per day with data: bounded by the calendar.
    w = Window.orderBy(F.col("event_date").desc())
    d = daily_mart.withColumn("_r", F.row_number().over(w))
    one = d.agg(
        F.max("event_date").alias("latest_date"),
        F.max_by("revenue", F.when(F.col("_r") == 1, F.lit(1))).alias("latest_revenue"),
        F.max_by("rev_dod_pct", F.when(F.col("_r") == 1, F.lit(1))).alias("rev_dod"),
        F.max_by("cost_dod_pct", F.when(F.col("_r") == 1, F.lit(1))).alias("cost_dod"),
        F.sum(F.when(F.col("_r") <= 7, F.col("revenue"))).alias("r_rev"),
        F.sum(F.when(F.col("_r").between(8, 14), F.col("revenue"))).alias("p_rev"),
        F.sum(F.when(F.col("_r") <= 7, F.col("cost_krw"))).alias("r_cost"))
    week = safe_div(F.col("r_rev") - F.col("p_rev"), "p_rev") * 100
    roas = div0("r_rev", "r_cost")
    one = one.withColumns({"week_change": week, "week_roas": roas})
    band = first_match([(F.col("week_change") >= 10, "up"), (F.col("week_change") <= -10, "down")],
                       "flat")
    roas_band = first_match([(F.col("week_roas") >= 3, "strong"), (F.col("week_roas") >= 2, "ok")],
                            "weak")
    k = _kw(keyword_mart)
    bad_kw = k.filter((F.col("cost_30d") > 5_000) & (F.col("roas_30d") < 1)).agg(
        F.count(F.lit(1)).alias("bad_keywords"))
    one = one.crossJoin(bad_kw)
    causes = F.array_compact(F.array(
        F.when(F.col("rev_dod") < 0, F.lit("daily_revenue_down")),
        F.when(F.col("week_change") < -10, F.lit("weekly_revenue_down")),
        F.when(F.col("cost_dod") < -10, F.lit("daily_cost_down")),
        F.when((F.col("cost_dod") > 10) & (F.col("cost_dod") > F.coalesce(F.col("rev_dod"), F.lit(0.0))),
               F.lit("cost_outpacing_revenue")),
        F.when(F.col("bad_keywords") > 0, F.lit("losing_keywords"))))
    summary = one.select(
        F.lit("summary").alias("section"), F.col("latest_date").cast("string").alias("label"),
        F.col("latest_revenue").alias("value"), F.col("week_change").alias("change_pct"),
        F.concat_ws(",", band, roas_band).alias("detail"),
        F.array_join(causes, ",").alias("causes"))
    camp = (search_mart.filter(F.col("grain") == "campaign")
            .groupBy("campaign_name", "event_date").agg(F.sum(_z("revenue")).alias("rev")))
    cw = Window.partitionBy("campaign_name").orderBy(F.col("event_date").desc())
    camp = camp.withColumn("_r", F.row_number().over(cw))
    per = camp.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("_dates"),
        F.sum(F.when(F.col("_r") <= 7, F.col("rev"))).alias("r"),
        F.sum(F.when(F.col("_r").between(8, 14), F.col("rev"))).alias("p"))
    per = per.withColumn("chg", safe_div(F.col("r") - F.col("p"), "p") * 100)
    sharp = per.filter((F.col("_dates") >= 14) & (F.col("p") > 50_000) & (F.col("chg") < -20)).select(
        F.lit("sharp_decline").alias("section"), F.col("campaign_name").alias("label"),
        F.col("r").alias("value"), F.col("chg").alias("change_pct"),
        F.lit(None).cast("string").alias("detail"), F.lit(None).cast("string").alias("causes"))
    return summary.unionByName(sharp)


# R33 -----------------------------------------------------------------------

def weekday_efficiency(daily_mart: DataFrame) -> DataFrame:
    """Weekdays ranked by ROAS of summed revenue and cost."""
    t = daily_mart.groupBy(F.dayofweek("event_date").cast("long").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum(_z("revenue")).cast("double").alias("revenue"),
        F.sum(_z("cost_krw")).cast("double").alias("cost"))
    t = t.withColumn("roas", div0("revenue", "cost"))
    # Seven rows at most.
    w = Window.orderBy(F.col("roas").desc(), F.col("weekday").asc())
    return t.select("weekday", F.row_number().over(w).cast("long").alias("rank"), "days",
                    "revenue", "cost", "roas")


# R34 -----------------------------------------------------------------------

def keyword_movers(trend_mart: DataFrame, search_mart: DataFrame, n: int = 10,
                   min_changes: int = 5, min_dates: int = 14, min_revenue: float = 1_000) -> DataFrame:
    """Top rising (> 5%) and falling (< −5%) keywords.

    The trend path takes each keyword's latest trend row and its weekly
    revenue change.  When fewer than ``min_changes`` keywords moved and the
    performance mart spans at least ``min_dates`` dates, the last seven of
    those dates are recomputed against the seven before from the mart's
    keyword rows instead, skipping keywords under ``min_revenue`` in both
    windows; growth from 0 counts as 100%.
    """
    key = ["keyword", "campaign_name"]
    latest = (trend_mart.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
              .groupBy(*key).agg(F.max_by(F.struct("revenue", "rev_wow_pct", "rev_7d_avg"),
                                          "event_date").alias("_l")))
    cur = F.coalesce(F.col("_l.revenue"), F.lit(0.0))
    wow = F.coalesce(F.col("_l.rev_wow_pct"), F.lit(0.0))
    trend = latest.select(
        *key, cur.alias("current_revenue"),
        F.when(wow != 0, cur / (1 + wow / 100)).otherwise(F.coalesce(F.col("_l.rev_7d_avg"),
                                                                     F.lit(0.0)))
        .alias("previous_revenue"),
        wow.alias("change_pct")).filter((F.col("current_revenue") > 0) | (F.col("change_pct") != 0))
    moved = trend.agg(F.count_if(F.col("change_pct") != 0).alias("_moved"))
    dates = search_mart.select("event_date").distinct()
    # One row per calendar date: bounded by the calendar.
    dates = dates.withColumn("_r", F.row_number().over(Window.orderBy(F.col("event_date").desc())))
    n_dates = dates.agg(F.count(F.lit(1)).alias("_dates"))
    kw = search_mart.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    rows = kw.join(F.broadcast(dates.filter(F.col("_r") <= 14)), "event_date")
    recomputed = rows.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("_r") <= 7, _z("revenue"))), F.lit(0)).cast("double")
        .alias("current_revenue"),
        F.coalesce(F.sum(F.when(F.col("_r") > 7, _z("revenue"))), F.lit(0)).cast("double")
        .alias("previous_revenue"))
    recomputed = recomputed.filter((F.col("current_revenue") >= min_revenue)
                                   | (F.col("previous_revenue") >= min_revenue))
    recomputed = recomputed.withColumn(
        "change_pct", F.when(F.col("previous_revenue") > 0,
                             (F.col("current_revenue") - F.col("previous_revenue"))
                             / F.col("previous_revenue") * 100)
        .when(F.col("current_revenue") > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
    switch = moved.crossJoin(n_dates).select(
        ((F.col("_moved") < min_changes) & (F.col("_dates") >= min_dates)).alias("_recompute"))
    cols = [*key, "current_revenue", "previous_revenue", "change_pct"]
    a = trend.crossJoin(F.broadcast(switch)).filter(~F.col("_recompute")) \
        .select(*cols, F.lit("trend").alias("source"))
    b = recomputed.crossJoin(F.broadcast(switch)).filter(F.col("_recompute")) \
        .select(*cols, F.lit("recomputed").alias("source"))
    rows = a.unionByName(b).filter((F.col("current_revenue") > 0) | (F.col("previous_revenue") > 0))
    direction = first_match([(F.col("change_pct") > 5, "rising"), (F.col("change_pct") < -5, "falling")],
                            None)
    rows = rows.withColumn("direction", direction).filter(F.col("direction").isNotNull())
    w = Window.partitionBy("direction").orderBy(
        F.when(F.col("direction") == "rising", -F.col("change_pct")).otherwise(F.col("change_pct")),
        *key)
    return (rows.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= n)
            .select("direction", "rank", *cols, "source"))
