"""Hand-worked cases and brute-force checks of single operators.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import ingest, ranking, reports_social
from vitrine.sources import sinks


def _ntile(n_rows, buckets, rank):
    base, extra = divmod(n_rows, buckets)
    if rank <= extra * (base + 1):
        return (rank - 1) // (base + 1) + 1
    return extra + (rank - extra * (base + 1) - 1) // base + 1


def test_global_row_number_and_ntile_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"u{i:03d}", rng.choice([1, 2, 2, 3, None])) for i in range(53)]
    df = spark.createDataFrame(rows, "user string, v int")
    order = [F.col("v").asc_nulls_last(), F.col("user").asc()]
    ranked, total = ranking.global_row_number(df, order, "rk", partitions=4)
    assert total == 53
    got = {r.user: r.rk for r in ranked.collect()}
    brute = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {u: i + 1 for i, (u, _) in enumerate(brute)}
    tiles = ranked.select("user", ranking.ntile_of(F.col("rk"), F.lit(total), 5).alias("t"))
    for r in tiles.collect():
        assert r.t == _ntile(53, 5, got[r.user])


def test_merge_by_key_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, p string, v int")
    batch = spark.createDataFrame([(2, "b", 99), (4, "d", 40)], "k int, p string, v int")
    once = sinks.merge_by_key(target, batch, ["k", "p"])
    twice = sinks.merge_by_key(once, batch, ["k", "p"])
    expected = {(1, "a", 10), (2, "b", 99), (3, "c", 30), (4, "d", 40)}
    assert {tuple(r) for r in once.collect()} == expected
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_replace_ranges_matches_sequential_application(spark):
    rng = random.Random(3)
    day = dt.date(2026, 10, 1)
    stored = [("x", day + dt.timedelta(days=d), f"s{d}") for d in range(20)] + \
             [("y", day + dt.timedelta(days=d), f"s{d}") for d in range(20)]
    batches = []
    for f in range(6):
        brand = rng.choice("xy")
        lo = rng.randrange(0, 15)
        days = sorted(rng.sample(range(lo, lo + 6), 4))
        batches += [(brand, day + dt.timedelta(days=d), f"b{f}-{d}", f) for d in days]
    state = list(stored)
    for f in sorted({b[3] for b in batches}):
        rows = [b for b in batches if b[3] == f]
        brand = rows[0][0]
        lo, hi = min(r[1] for r in rows), max(r[1] for r in rows)
        state = [r for r in state if not (r[0] == brand and lo <= r[1] <= hi)]
        state += [r[:3] for r in rows]
    t = spark.createDataFrame(stored, "brand string, event_date date, v string")
    b = spark.createDataFrame(batches, "brand string, event_date date, v string, fetched_at int")
    got = sinks.replace_ranges(t, b, "event_date", "brand", "fetched_at")
    assert sorted(tuple(r) for r in got.collect()) == sorted(state)


def test_budget_reallocation_example(spark):
    rows = [("2026-10-27", "facebook - feed", 200_000.0, 160_000.0, 4),
            ("2026-10-27", "instagram - reels", 50_000.0, 0.0, 0),
            ("2026-10-27", "audience_network - classic", 20_000.0, 4_000.0, 1)]
    mart = spark.createDataFrame(rows, "event_date string, placement string, spend_krw double, "
                                       "revenue double, purchases long") \
        .withColumn("event_date", F.to_date("event_date"))
    out = {r.placement: r for r in reports_social.reallocate_budget(mart, "2026-11-01").collect()}
    assert out["facebook - feed"].action == "boost"
    assert out["facebook - feed"].new_spend == 260_000.0
    assert out["facebook - feed"].new_revenue == 206_400.0
    assert (out["instagram - reels"].new_spend, out["instagram - reels"].new_revenue) == (0.0, 0.0)
    assert out["audience_network - classic"].action == "cut"
    assert (out["audience_network - classic"].new_spend,
            out["audience_network - classic"].new_revenue) == (10_000.0, 2_000.0)


def test_utm_tags_parse_odd_strings(spark):
    tags = [("a1", " UTM_Source = Naver & utm_medium=cpc&utm_campaign=fw=26&utm_campaign= last "),
            ("a2", "utm_campaign=&utm_term=a=b&x"),
            ("a3", None)]
    ads = spark.createDataFrame(tags, "id string, url_tags string")
    got = {r.ad_id: (r.utm_source, r.utm_medium, r.utm_campaign)
           for r in ingest.parse_utm_tags(ads).collect()}
    assert got["a1"] == ("Naver", "cpc", "last")
    assert got["a2"] == (None, None, "")
    assert got["a3"] == (None, None, None)


def test_actions_are_picked_and_summed(spark):
    schema = T.StructType([T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("action_type", T.StringType()), T.StructField("value", T.StringType())])))])
    df = spark.createDataFrame([([("onsite_web_purchase", "2"), ("purchase", "3.7"),
                                  ("offsite_conversion.fb_pixel_purchase", "oops"),
                                  ("omni_purchase", "1")],)], schema)
    r = df.select(
        ingest.sum_actions(F.col("actions"), ingest.PURCHASE_ACTIONS, True).alias("s"),
        ingest.pick_actions(F.col("actions"), (ingest.PIXEL_PURCHASE, ingest.ONSITE_PURCHASE),
                            True).alias("p")).first()
    assert r.s == 4
    assert r.p == 0


def test_search_stats_keep_every_fetch_and_count_repeats_once(spark):
    def answers(day, name, shown):
        """One fetch: the campaign and its keyword are listed twice, one copy incomplete."""
        stats = {"impCnt": str(shown), "clkCnt": 5, "salesAmt": "500", "purchaseCcnt": 1, "purchaseConvAmt": 9000}
        bodies = [
            ("campaigns", "7", [{"nccCampaignId": "c1", "name": name, "campaignTp": "SHOPPING"},
                                {"nccCampaignId": "c1", "campaignTp": "SHOPPING"}]),
            ("adgroups", "c1", [{"nccAdgroupId": "g1", "name": "group"}, {"nccAdgroupId": "g1"}]),
            ("keywords", "g1", [{"nccKeywordId": "k1", "keyword": "serum", "status": "ELIGIBLE"}] * 2),
            ("daily_stats", "c1", {"data": [{"dateStart": f"2026-10-0{day}", **stats}, {"dateStart": "", **stats}]}),
            ("keyword_stats", "k1", {"data": [{"id": "k1", **stats}]}),
            ("keyword_stats", "k1", None),
            ("term_stats", "g1", [{"searchKeyword": " balm ", **stats}, {"keyword": "oil", "date": "2026-10-02",
                                   "impCnt": 3, "ccnt": 2, "convAmt": "70"}, {"searchKeyword": " ", **stats}])]
        return [(dt.datetime(2026, 10, day + 7), kind, "shop", "7", entity, dt.date(2026, 10, day),
                 dt.date(2026, 10, day + 6), json.dumps(body)) for kind, entity, body in bodies]

    landed = answers(1, "spring", 100) + answers(2, "summer", 80)
    payloads = spark.createDataFrame(
        landed + landed[:3], "fetched_at timestamp, endpoint string, brand string, customer_id string, "
        "entity_id string, since date, until date, body string")
    rows = sorted((r.grain, r.campaign_name, r.event_date.day, r.impressions)
                  for r in ingest.normalize_search_stats(payloads).collect())
    assert rows == [("campaign", "spring", 1, 100), ("campaign", "summer", 2, 80),
                    ("keyword", "spring", 1, 100), ("keyword", "summer", 2, 80)]
    terms = sorted((r.campaign_name, r.keyword, r.event_date.day, r.conversions, r.conversion_value)
                   for r in ingest.normalize_shopping_terms(payloads).collect())
    assert terms == [("spring", "balm", 7, 1, 9000.0), ("spring", "oil", 2, 2, 70.0),
                     ("summer", "balm", 8, 1, 9000.0), ("summer", "oil", 2, 2, 70.0)]


def test_revised_and_odd_spend_records_count_once(spark):
    def page(day, spend, value):
        record = {"date_start": "2026-10-01", "ad_id": "a1", "campaign_name": "c", "spend": spend,
                  "actions": [{"action_type": "purchase", "value": v} for v in ("2", value)],
                  "action_values": [{"action_type": "purchase", "value": v} for v in ("50", value)]}
        return (dt.datetime(2026, 10, day), "insights", "acc", json.dumps({"data": [record]}))

    pages = spark.createDataFrame([page(2, "100", "1"), page(3, "120", "NaN"), page(3, "120", "NaN")],
                                  "fetched_at timestamp, endpoint string, account_id string, body string")
    [row] = ingest.normalize_ad_spend(pages).collect()
    assert (row.spend_krw, row.platform_conversions, row.platform_revenue) == (120, 2, 50)
    huge = spark.createDataFrame([page(2, "100", "1e30")], pages.schema)
    assert ingest.normalize_ad_spend(huge).first().platform_conversions == 2


def _creative_mart(spark, rows):
    """Rows of (ad, ad set, day, spend, site revenue, platform revenue, clicks)."""
    return spark.createDataFrame(rows, "ad_id string, adset_name string, event_date date, spend_krw double, "
                                 "ga_revenue double, meta_purchase_value double, clicks long").select(
        "*", F.lit(1000).cast("long").alias("impressions"), F.lit(1.0).alias("frequency"),
        F.lit(1.0).alias("ga_avg_engagement_sec"),
        *[F.lit(0).cast("long").alias(c) for c in ("ga_sessions", "ga_add_to_cart", "ga_checkouts",
                                                   "ga_purchases", "meta_purchases", "reach")])


def test_single_ads_are_not_judged_against_their_set(spark):
    day = dt.date(2026, 10, 30)
    mart = _creative_mart(spark, [("a1", "alone", day, 60_000.0, 0.0, 0.0, 1), ("b1", "pair", day, 60_000.0, 0.0, 0.0, 1),
                                  ("b2", "pair", day, 60_000.0, 90_000.0, 0.0, 1), ("c1", "idle", day, 1.0, 0.0, 0.0, 1),
                                  ("c2", "idle", day, 1.0, 0.0, 0.0, 1)])
    found = {(r.adset_name, r.ad_id, r.finding) for r in reports_social.adset_findings(mart).collect()}
    assert {f for f in found if f[2] in ("stop", "roas_gap")} == {("pair", "b1", "stop"), ("pair", None, "roas_gap")}


def test_active_ads_without_delivery_stay_in_the_overview(spark):
    mart = _creative_mart(spark, [("a1", "s", dt.date(2026, 10, 30), 100.0, 0.0, 50.0, 10)])
    creatives = spark.createDataFrame([("a1", "ACTIVE"), ("a2", "ACTIVE"), ("a3", "PAUSED")],
                                      "ad_id string, effective_status string").select(
        "*", *[F.lit("x").alias(c) for c in ("ad_name", "body_text", "image_url")])
    rows = reports_social.ad_overview(mart, creatives).filter("section = 'active_ad' and metric = 'spend_krw'")
    assert {r.ad_id: r.value for r in rows.collect()} == {"a1": 100.0, "a2": 0.0}


def test_a_failed_swap_keeps_the_old_table(spark, tmp_out):
    target = f"{tmp_out}/table"
    sinks.write_mart(spark.range(3), target)
    with pytest.raises(OSError):
        sinks.swap_in(spark, f"{tmp_out}/never-written", target)
    assert spark.read.parquet(target).count() == 3
    sinks.write_mart(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5


def test_a_day_with_most_rows_is_written_by_several_tasks(spark, tmp_out):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(200_000).select("id", F.uuid().alias("noise"),
                                           F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("day"))
        sinks.write_mart(rows, f"{tmp_out}/days", partition_by=["day"])
    finally:
        spark.conf.set(size, before)
    files = spark.read.parquet(f"{tmp_out}/days").filter("day = 'a'").select(F.input_file_name()).distinct()
    assert files.count() > 3
