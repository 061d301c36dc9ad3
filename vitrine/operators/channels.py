"""Channel reports: period comparison, conversion paths and spend reconciliation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.config import AS_OF, US_PER_DAY
from vitrine.functions.metrics import METRICS, change, direction, is_rate
from vitrine.operators.web import flatten
from vitrine.sources.sinks import latest_per_key
from vitrine.sources.tables import filter_shards

COMPARED = ("spend_krw", "ga_revenue", "cpc", "cpm", "cac_krw", "cpa_krw", "roas", "platform_roas", "aov", "ctr_pct",
            "click_to_purchase_pct", "session_cvr_pct", "user_cvr_pct", "atc_rate_pct", "cart_abandonment_pct")


def channel_comparison(spend_mart: DataFrame, start=None, end=None, shift: int = 7, as_of=AS_OF,
                       metrics: Sequence[str] = COMPARED, flat: float = 0.5) -> DataFrame:
    """Metrics per channel from ``start`` to ``end`` (by default the seven days before
    ``as_of``) against the same days ``shift`` days earlier, one row per channel and metric.

    Both periods are summed in one pass; where they overlap, a day counts in both.
    """
    day = lambda value: value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
    end = day(end) if end else day(as_of) - dt.timedelta(days=1)
    start = day(start) if start else end - dt.timedelta(days=6)
    back = dt.timedelta(days=shift)
    periods = {"current": F.col("event_date").between(F.lit(start), F.lit(end)),
               "previous": F.col("event_date").between(F.lit(start - back), F.lit(end - back))}
    parts = sorted(set().union(*(METRICS[m].parts for m in metrics)))
    sums = (spend_mart.filter(periods["current"] | periods["previous"]).groupBy("utm_source").agg(*[
        F.coalesce(F.sum(F.when(inside, F.col(part).cast("double"))), F.lit(0.0)).alias(f"{period}_{part}")
        for period, inside in periods.items() for part in parts]))
    value = lambda metric, period: METRICS[metric].value(lambda part: F.col(f"{period}_{part}"))
    rows = sums.select("utm_source", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), value(m, "current").alias("current_value"),
                 value(m, "previous").alias("previous_value")) for m in metrics])))
    now, before, metric = F.col("current_value"), F.col("previous_value"), F.col("metric")
    rows = rows.withColumn("change", change(now, before, metric.isin(*filter(is_rate, metrics))))
    rows = rows.withColumn("direction", direction(now, before, F.col("change"), flat))
    lower = metric.isin(*(m for m in metrics if METRICS[m].lower_is_better))
    return rows.withColumn("better", F.when(F.col("direction") == "up", ~lower).when(F.col("direction") == "down", lower))


# Conversion paths ------------------------------------------------------------

def conversion_paths(web_events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Channel sequences of the visits in the days before each purchase.

    A user's visits are first joined to runs of one channel without a longer gap than the
    look-back.  Running counts of runs that began by the purchase and of runs that ended
    before its window number the runs it saw, so no purchase is paired with single visits.
    Equal stretches of a user's runs are spelled out once.
    """
    span = lookback_days * US_PER_DAY
    events = flatten(filter_shards(web_events)).filter(F.col("event_name").isin("purchase", "session_start"))
    purchases = (events.filter((F.col("event_name") == "purchase") & F.col("revenue_usd").isNotNull())
                 .groupBy(F.col("user_pseudo_id").alias("user"), F.col("event_us").alias("at"))
                 .agg(F.count("*").alias("purchases"), F.sum("revenue_usd").alias("revenue")))
    source = F.lower("param_source")
    visits = (events.filter((F.col("event_name") == "session_start") & F.col("user_pseudo_id").isNotNull())
              .select(F.col("user_pseudo_id").alias("user"), F.col("event_us").alias("at"),
                      F.when(source != "", source).otherwise("(direct)").alias("channel")).distinct())
    order = Window.partitionBy("user").orderBy("at", "channel")
    begins = (F.lag("channel").over(order).isNull() | (F.lag("channel").over(order) != F.col("channel"))
              | (F.col("at") - F.lag("at").over(order) > span))
    runs = (visits.withColumn("begins", begins)
            .withColumn("run", F.sum(F.col("begins").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("channel").alias("channel")))
    # Marks of one user in time order; ``rank`` puts beginnings before and endings after an equal time.
    mark = lambda kind, at, rank: F.struct(F.lit(kind).alias("kind"), at.alias("time"), F.lit(rank).alias("rank"))
    marks = (runs.select("user", F.lit(None).cast("long").alias("at"),
                         F.explode(F.array(mark("begin", F.col("first"), 0), mark("end", F.col("last"), 2))).alias("mark"))
             .unionByName(purchases.filter("user is not null").select("user", "at", F.explode(F.array(
                 mark("until", F.col("at"), 1), mark("since", F.col("at") - span, 1))).alias("mark"))))
    so_far = (Window.partitionBy("user").orderBy("mark.time", "mark.rank").rowsBetween(Window.unboundedPreceding, 0))
    passed = lambda kind: F.count_if(F.col("mark.kind") == kind).over(so_far)
    kind = F.col("mark.kind")
    seen = (marks.select("user", "at", "mark", passed("begin").alias("begun"), passed("end").alias("ended"))
            .filter("at is not null").groupBy("user", "at")
            .agg(F.max(F.when(kind == "until", F.col("begun"))).alias("until"),
                 (F.max(F.when(kind == "since", F.col("ended"))) + 1).alias("since")))
    bought = (purchases.join(seen, ["user", "at"], "left")
              .withColumn("none", F.coalesce(F.col("since") > F.col("until"), F.lit(True))))
    stretches = (bought.withColumns({"since": F.when(~F.col("none"), F.col("since")), "until": F.when(~F.col("none"), F.col("until"))})
                 .groupBy("user", "since", "until").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")))
    spelled = (stretches.filter("since is not null")
               .select("user", "since", "until", F.explode(F.sequence("since", "until")).alias("run"))
               .join(runs.select("user", "run", "channel"), ["user", "run"])
               .groupBy("user", "since", "until").agg(F.sort_array(F.collect_list(F.struct("run", "channel"))).alias("steps"))
               .select("user", "since", "until", F.col("steps.channel").alias("steps")))
    return (stretches.join(spelled, ["user", "since", "until"], "left")
            .select("user", "purchases", "revenue", F.coalesce(F.array_size("steps"), F.lit(0)).cast("long").alias("steps"),
                    F.coalesce(F.array_join("steps", " > "), F.lit("(none)")).alias("path"))
            .groupBy("path", "steps").agg(F.sum("purchases").alias("purchases"), F.count_distinct("user").alias("buyers"),
                                          F.sum("revenue").alias("revenue")))


# Spend reconciliation ----------------------------------------------------------

def reconcile_spend(ad_spend: DataFrame, ad_insights: DataFrame, platform: str = "meta") -> DataFrame:
    """Spend and clicks per day and ad in the spend table beside the insight table.

    Copies of a spend row count once (the latest loaded).  A missing amount is 0 and a
    missing side NULL, yet counts as 0 in the difference, so that all differences add up to
    the difference of both tables.
    """
    key = ["event_date", "ad_id"]
    amount = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    spend = (latest_per_key(ad_spend.filter(F.col("platform") == platform)
                            .select(*key, "spend_krw", "clicks", "loaded_at"), key, "loaded_at")
             .select(*key, amount("spend_krw", "double"), amount("clicks", "long"), F.lit(True).alias("in_spend")))
    insights = ad_insights.groupBy(*key).agg(
        F.coalesce(F.sum("spend_krw"), F.lit(0)).cast("double").alias("insights_spend_krw"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("insights_clicks"), F.lit(True).alias("in_insights"))
    presence = (F.when(F.col("in_insights").isNull(), "spend_only").when(F.col("in_spend").isNull(), "insights_only")
                .otherwise("both"))
    zero = lambda name: F.coalesce(name, F.lit(0.0))
    return spend.join(insights, key, "full").select(
        *key, presence.alias("presence"), "spend_krw", "insights_spend_krw",
        (zero("spend_krw") - zero("insights_spend_krw")).alias("difference_krw"), "clicks", "insights_clicks")


def reconciliation_by_day(rows: DataFrame) -> DataFrame:
    """Ads per presence and the totals of both sides per day; a row without a date adds up all days."""
    count = lambda presence: F.count_if(F.col("presence") == presence).alias(presence)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
    return (rows.rollup("event_date")
            .agg(count("both"), count("spend_only"), count("insights_only"), total("spend_krw"),
                 total("insights_spend_krw"), total("difference_krw")).orderBy(F.asc_nulls_last("event_date")))
