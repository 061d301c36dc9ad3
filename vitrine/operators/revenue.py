"""Daily revenue: what each day was expected to bring, which days stand out, and the weeks ahead.

One model serves both questions.  It is fitted for each group of a daily series (a channel,
say, or the whole shop) from medians alone, so that single extreme days hardly move it:

* a straight trend, the median slope between days of the same weekday (Sen's seasonal slope),
  used only if the seasonal Kendall test tells it from chance;
* a level for each weekday, with a slope of its own where that fits clearly better, as it
  does when the weekly pattern grows with the revenue;
* the usual difference of public holidays, once three of them have been seen.

A group's series is as long as the calendar, however many purchases it sums up.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Collection, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.config import AS_OF
from vitrine.functions import local_date_of_micros, yyyymmdd_to_date
from vitrine.sources.tables import filter_shards

#: Public holidays of South Korea in 2025 and 2026, substitute and election days included.
HOLIDAYS = (
    "2025-01-01", "2025-01-27", "2025-01-28", "2025-01-29", "2025-01-30", "2025-03-01", "2025-03-03", "2025-05-05",
    "2025-05-06", "2025-06-03", "2025-06-06", "2025-08-15", "2025-10-03", "2025-10-05", "2025-10-06", "2025-10-07",
    "2025-10-08", "2025-10-09", "2025-12-25",
    "2026-01-01", "2026-02-16", "2026-02-17", "2026-02-18", "2026-03-01", "2026-03-02", "2026-05-05", "2026-05-24",
    "2026-05-25", "2026-06-03", "2026-06-06", "2026-08-15", "2026-08-17", "2026-09-24", "2026-09-25", "2026-09-26",
    "2026-10-03", "2026-10-05", "2026-10-09", "2026-12-25",
)
#: Fewest days from which a weekday's own level, a weekday's own slope and a holiday effect are learnt.
LEVEL_DAYS, SLOPE_DAYS, HOLIDAY_DAYS = 3, 5, 3
_EPOCH = dt.date(1970, 1, 1)
_MODEL = ("weekday int, level double, slope double, holiday_effect double, scale double, "
          "low double, high double, origin date")


def two_sided_probability(z: Column) -> Column:
    """P(|Z| ≤ |z|) = erf(|z|/√2) for a standard normal Z.

    Abramowitz and Stegun 7.1.26 (absolute error below 1.5e-7), written
    as column arithmetic so it stays inside code generation.
    """
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741
                                                       + t * (-1.453152027 + t * 1.061405429))))
    return F.lit(1.0) - poly * F.exp(-x * x)


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on math.erf (driver-side
    constant for a threshold)."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


# The model -------------------------------------------------------------------

def _fit(day: np.ndarray, value: np.ndarray, holiday: np.ndarray, threshold: float) -> pd.DataFrame:
    """The model of one series, a row per weekday (Monday 0); ``day`` counts from 1970-01-01."""
    origin = day.max()
    at, weekday = (day - origin).astype(float), (day + 3) % 7
    ordinary = ~holiday if (~holiday).any() else np.ones(len(day), bool)
    own, spread = [np.zeros(0)] * 7, 0
    for w in range(7):
        chosen = np.flatnonzero(ordinary & (weekday == w))
        i, j = np.triu_indices(len(chosen), 1)
        own[w] = (value[chosen[j]] - value[chosen[i]]) / (at[chosen[j]] - at[chosen[i]])
        spread += len(chosen) * (len(chosen) - 1) * (2 * len(chosen) + 5) / 18
    slopes = np.concatenate(own)
    trends = len(slopes) and abs(np.sign(slopes).sum()) > 1.96 * math.sqrt(spread)
    shared = np.full(7, np.median(slopes) if trends else 0.0)

    def levels(slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flat = value - slope[weekday] * at
        level = np.full(7, np.median(flat[ordinary]))
        for w in range(7):
            chosen = ordinary & (weekday == w)
            if chosen.sum() >= LEVEL_DAYS:
                level[w] = np.median(flat[chosen])
        return level, flat - level[weekday]

    slope, (level, rest) = shared, levels(shared)
    if trends:
        steep = np.array([np.median(s) if len(s) >= SLOPE_DAYS * (SLOPE_DAYS - 1) / 2 else shared[w]
                          for w, s in enumerate(own)])
        other = levels(steep)
        if 2 * np.median(np.abs(other[1][ordinary])) < np.median(np.abs(rest[ordinary])):
            slope, (level, rest) = steep, other
    effect = float(np.median(rest[holiday])) if holiday.sum() >= HOLIDAY_DAYS else 0.0
    rest = rest - effect * holiday
    least = 1e-9 * max(1.0, np.abs(value).max())  # less is rounding
    scale = 1.4826 * np.median(np.abs(rest))
    if scale <= least:
        scale = max(least, np.std(rest, ddof=1) if len(rest) > 1 else 0.0)
    low, high = np.quantile(rest, [(1 - threshold) / 2, (1 + threshold) / 2])
    return pd.DataFrame({"weekday": np.arange(7), "level": level, "slope": slope, "holiday_effect": effect, "scale": scale,
                         "low": min(low, 0.0), "high": max(high, 0.0), "origin": _EPOCH + dt.timedelta(days=int(origin))})


def fit_revenue_model(daily: DataFrame, threshold: float = 0.95, by: Sequence[str] = (),
                      holidays: Collection[str] = HOLIDAYS) -> DataFrame:
    """Seven rows, one for each weekday, for every group of ``daily`` (``event_date``,
    ``actual_revenue`` and the columns ``by``).

    ``low`` and ``high`` enclose the share ``threshold`` of the differences seen so far.
    Days may be missing; one without a date is ignored.
    """
    free = {(dt.date.fromisoformat(str(day)) - _EPOCH).days for day in holidays}

    def fitted(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        day = series["day"].to_numpy(np.int64)
        model = _fit(day, series["actual_revenue"].to_numpy(float), np.isin(day, list(free)), threshold)
        for place, name in enumerate(by):
            model.insert(place, name, series[name].iloc[0])
        return model

    keys = "".join(f"`{name}` {daily.schema[name].dataType.simpleString()}, " for name in by)
    model = (daily.filter("event_date is not null")
             .select(*by, F.unix_date("event_date").alias("day"), "actual_revenue")
             .groupBy(*by).applyInPandas(fitted, keys + _MODEL))
    return model.withColumns({"threshold": F.lit(threshold), "z_critical": F.lit(normal_quantile((1 + threshold) / 2))})


def with_expected(days: DataFrame, model: DataFrame, by: Sequence[str] = (),
                  holidays: Collection[str] = HOLIDAYS) -> DataFrame:
    """``days`` beside their model's row, with the revenue ``expected`` on each."""
    holiday = F.col("event_date").isin([dt.date.fromisoformat(str(day)) for day in holidays])
    return (days.withColumn("weekday", F.weekday("event_date")).join(model, [*by, "weekday"])
            .withColumn("expected", F.col("level") + F.col("slope") * F.datediff("event_date", "origin")
                        + F.when(holiday, F.col("holiday_effect")).otherwise(0.0)))


# Days that stand out -----------------------------------------------------------

def daily_purchase_revenue(web_events: DataFrame, **by: Column) -> DataFrame:
    """Daily revenue of every purchase row (intraday and repeats included), for each value
    of the columns ``by`` if there are any; days without purchases have no row."""
    p = web_events.filter(F.col("event_name") == "purchase")
    return p.groupBy(*(column.alias(name) for name, column in by.items()),
                     yyyymmdd_to_date(F.col("event_date")).alias("event_date")).agg(
        F.coalesce(F.sum("ecommerce.purchase_revenue"), F.lit(0.0)).alias("actual_revenue"))


def score_revenue(daily: DataFrame, model: DataFrame, by: Sequence[str] = (),
                  holidays: Collection[str] = HOLIDAYS) -> DataFrame:
    """Bounds, anomaly flag and probability for each day of each group.

    is_anomaly is decided by the bounds; the probability is nudged by at
    most the approximation error so that ``probability > threshold``
    holds exactly for the days outside the bounds.
    """
    j = with_expected(daily, model, by, holidays)
    margin = F.col("z_critical") * F.col("scale")
    j = j.withColumns({"lower_bound": F.col("expected") - margin, "upper_bound": F.col("expected") + margin})
    outside = (F.col("actual_revenue") < F.col("lower_bound")) | (F.col("actual_revenue") > F.col("upper_bound"))
    raw = two_sided_probability((F.col("actual_revenue") - F.col("expected")) / F.col("scale"))
    th = F.col("threshold")
    prob = F.when(outside, F.greatest(raw, th + F.lit(1e-9))).otherwise(F.least(raw, th))
    prob = F.least(F.greatest(prob, F.lit(0.0)), F.lit(1.0))
    return j.select(*by, "event_date", "actual_revenue", outside.alias("is_anomaly"),
                    "lower_bound", "upper_bound", prob.alias("anomaly_probability"))


def revenue_anomalies(web_events: DataFrame, threshold: float = 0.95, holidays: Collection[str] = HOLIDAYS,
                      **by: Column) -> tuple[DataFrame, DataFrame]:
    """(scored days, fitted model) of the daily purchase revenue, with one model for each
    value of the columns ``by``, for instance ``channel=F.col("traffic_source.source")``."""
    daily = daily_purchase_revenue(web_events, **by)
    if by:
        daily = daily.fillna("(not set)", list(by))
    model = fit_revenue_model(daily, threshold, list(by), holidays)
    return score_revenue(daily, model, list(by), holidays), model


# The weeks ahead ---------------------------------------------------------------

def channel_revenue(web_events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Revenue per channel and Seoul date up to the last complete day, two days before
    ``as_of``, from the first day of the export; days without purchases count as 0.

    Repeated rows count once and still open shards not at all.
    """
    last = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=2)
    day = local_date_of_micros(F.col("event_timestamp"))
    source = F.lower("traffic_source.source")
    sums = (filter_shards(web_events).filter((F.col("event_name") == "purchase") & (day <= F.lit(last))).distinct()
            .groupBy(F.when(source != "", source).otherwise("(direct)").alias("channel"), day.alias("event_date"))
            .agg(F.sum("ecommerce.purchase_revenue").alias("revenue")))
    first = web_events.agg(local_date_of_micros(F.min("event_timestamp")).alias("first"))
    days = (sums.select("channel").distinct().join(F.broadcast(first))
            .select("channel", F.explode(F.sequence("first", F.lit(last))).alias("event_date")))
    return days.join(sums, ["channel", "event_date"], "left").select(
        "channel", "event_date", F.coalesce("revenue", F.lit(0.0)).alias("actual_revenue"))


def revenue_forecast(history: DataFrame, model: DataFrame, as_of=AS_OF, days: int = 28,
                     holidays: Collection[str] = HOLIDAYS) -> DataFrame:
    """Expected revenue per channel on each of the ``days`` days from ``as_of``, with the
    range that held the model's share of past days, never below 0.

    ``baseline`` is what the channel took on the last day of the same weekday.
    """
    start = dt.date.fromisoformat(str(as_of))
    latest = history.groupBy("channel", F.weekday("event_date").alias("weekday")).agg(
        F.max_by("actual_revenue", "event_date").alias("baseline"))
    ahead = history.select("channel").distinct().withColumn("event_date", F.explode(F.sequence(
        F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))))
    above_0 = lambda amount: F.greatest(amount, F.lit(0.0))
    return (with_expected(ahead, model, ["channel"], holidays).join(latest, ["channel", "weekday"], "left")
            .select("channel", "event_date", above_0(F.col("expected")).alias("forecast"),
                    above_0(F.col("expected") + F.col("low")).alias("lower"),
                    above_0(F.col("expected") + F.col("high")).alias("upper"),
                    F.coalesce("baseline", F.lit(0.0)).alias("baseline")))
