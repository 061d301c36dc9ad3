"""Significance tests between the ads of an ad set."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Successes and trials of each compared rate.
RATES = {"ctr": ("clicks", "impressions"), "cvr": ("ga_purchases", "ga_sessions")}


def two_sided_p(z: Column) -> Column:
    """Chance that a standard normal value lies at least as far from 0 as z: erfc(|z| / √2).

    The integral for erfc summed at steps of 1/2, with the known remainder of that sum;
    ten digits are right for far values too, which 1 - erf would lose.
    """
    x = F.abs(z) / math.sqrt(2)
    terms = sum(2 * math.exp(-n * n / 4) / (x * x + n * n / 4) for n in range(1, 13))
    whole = x * F.exp(-x * x) / (2 * math.pi) * (1 / (x * x) + terms)
    remainder = F.when(x < 2 * math.pi, 2 / F.expm1(4 * math.pi * x)).otherwise(0.0)
    return F.when(x < 1e-5, 1 - 2 / math.sqrt(math.pi) * x).otherwise(whole - remainder)


def creative_ab_tests(performance: DataFrame, significance: float = 0.05) -> DataFrame:
    """Two-proportion z-tests between any two ads of an ad set, per rate.

    p-values are multiplied by the number of comparisons in the ad set (Bonferroni), so
    that among many ads none wins by chance.  Ads without trials, or with more successes
    than trials, take no part.
    """
    amounts = [name for pair in RATES.values() for name in pair]
    ads = (performance.filter("ad_id is not null").groupBy("adset_name", F.col("ad_id").cast("string").alias("ad"))
           .agg(*(F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in amounts)))
    rates = (ads.select("adset_name", "ad", F.inline(F.array(*(
        F.struct(F.lit(metric).alias("metric"), F.col(wins).alias("wins"), F.col(trials).alias("trials"))
        for metric, (wins, trials) in RATES.items())))).filter("trials > 0 and wins <= trials")
        .withColumn("ads", F.count("*").over(Window.partitionBy("adset_name", "metric"))))
    a = rates.select("adset_name", "metric", "ads", *(F.col(name).alias(f"{name}_a") for name in ("ad", "wins", "trials")))
    b = rates.select(F.col("adset_name").alias("other_set"), F.col("metric").alias("other_metric"),
                     *(F.col(name).alias(f"{name}_b") for name in ("ad", "wins", "trials")))
    pairs = a.join(b, F.col("adset_name").eqNullSafe(F.col("other_set")) & (F.col("metric") == F.col("other_metric"))
                   & (F.col("ad_a") < F.col("ad_b")))
    pooled = (F.col("wins_a") + F.col("wins_b")) / (F.col("trials_a") + F.col("trials_b"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("trials_a") + 1 / F.col("trials_b")))
    tested = (pairs.withColumns({"a_rate": F.col("wins_a") / F.col("trials_a"), "b_rate": F.col("wins_b") / F.col("trials_b")})
              .withColumn("z", F.when((pooled > 0) & (pooled < 1), (F.col("a_rate") - F.col("b_rate")) / error).otherwise(0.0))
              .withColumn("p_value", two_sided_p(F.col("z")))
              .withColumn("p_adjusted", F.least(F.lit(1.0), F.col("p_value") * (F.col("ads") * (F.col("ads") - 1) / 2))))
    better = F.when(F.col("a_rate") > F.col("b_rate"), F.col("ad_a")).otherwise(F.col("ad_b"))
    return tested.select("adset_name", "metric", F.col("ad_a"), F.col("ad_b"), "a_rate", "b_rate", "z", "p_value", "p_adjusted",
                         F.when(F.col("p_adjusted") < significance, better).alias("winner"))
