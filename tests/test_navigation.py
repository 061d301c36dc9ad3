"""Page steps, the export audit and tests between ads, on small tables made up for the tests."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from vitrine import jobs
from vitrine.operators import experiments


def test_steps_read_the_export_once(spark, sf0001):
    steps = jobs.page_flow(spark, sf0001)
    steps.collect()
    plan = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_normal_tails(spark):
    far = [0.0, 1e-9, 1e-5, 2e-5, 0.01, 0.5, 1.96, -3.0, 6.0, 8.8, 8.9, 12.0, 30.0]
    rows = spark.createDataFrame([(z,) for z in far], "z double").select("z", experiments.two_sided_p(F.col("z")).alias("p"))
    for r in rows.collect():
        assert r.p == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), rel=1e-9, abs=0)


def test_ads_are_compared_within_their_set(spark):
    rows = [("s", "a", 50, 1000, 5, 40), ("s", "a", 50, 1000, None, None), ("s", "b", 180, 2000, 5, 40),
            ("s", "c", 100, 1000, 9, 4), (None, "d", 0, 10, 0, 0), (None, "e", 0, 20, 0, 0), ("t", "f", 1, 10, 1, 1)]
    found = experiments.creative_ab_tests(spark.createDataFrame(
        rows, "adset_name string, ad_id string, clicks long, impressions long, ga_purchases long, ga_sessions long")).collect()
    sums = {"ctr": {"a": (100, 2000), "b": (180, 2000), "c": (100, 1000)}, "cvr": {"a": (5, 40), "b": (5, 40)}}
    expected = {(None, "ctr", "d", "e"): (0.0, 1.0, None)}
    for metric, ads in sums.items():
        pairs = list(combinations(sorted(ads), 2))
        for a, b in pairs:
            (x, n), (y, m) = ads[a], ads[b]
            p = (x + y) / (n + m)
            z = (x / n - y / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m))
            adjusted = min(1, math.erfc(abs(z) / math.sqrt(2)) * len(pairs))
            expected["s", metric, a, b] = (z, adjusted, (a if z > 0 else b) if adjusted < 0.05 else None)
    assert {(r.adset_name, r.metric, r.ad_a, r.ad_b) for r in found} == set(expected)
    for r in found:
        z, adjusted, winner = expected[r.adset_name, r.metric, r.ad_a, r.ad_b]
        assert (r.z, r.p_adjusted) == (pytest.approx(z), pytest.approx(adjusted)) and r.winner == winner
