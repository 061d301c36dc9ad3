"""Channel reports, mart labels and exports on rows made up here, worked out by hand or by
brute force."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

from pyspark.sql import functions as F

from tests.builders import WEB_EVENTS, event, micros
from vitrine import jobs
from vitrine.operators import channels, ingest, web
from vitrine.plans.exports import export_reports
from vitrine.sources import sinks
from vitrine.sources.tables import read_table

DAY = 86_400_000_000


def paths_by_brute_force(rows, days=30):
    """Purchases, buyers and revenue per path, by looking at every visit of every purchase."""
    visits = [(r[5], r[3], next((v[0] for k, v in r[7] if k == "source"), None)) for r in rows if r[4] == "session_start"]
    out = {}
    for r in rows:
        if r[4] != "purchase" or r[12][1] is None:
            continue
        seen = sorted((t, (c or "").lower() or "(direct)") for u, t, c in visits
                      if u == r[5] and u is not None and r[3] - days * DAY <= t <= r[3])
        steps = [c for i, (_, c) in enumerate(seen) if i == 0 or seen[i - 1][1] != c]
        entry = out.setdefault(" > ".join(steps) or "(none)", [len(steps), 0, set(), 0])
        entry[1] += 1
        entry[2] |= {r[5]} - {None}
        entry[3] += r[12][1]
    return {path: (steps, n, len(users), round(revenue, 6)) for path, (steps, n, users, revenue) in out.items()}


def test_conversion_paths_match_brute_force(spark):
    draw = random.Random(2)
    start = micros(2026, 9, 1)
    rows = []
    for user in ("a", "b", "c", None):
        for _ in range(40):
            at = start + draw.randrange(90) * DAY + draw.choice([0, 0, 1])
            rows.append(event("session_start", user, at, params={"source": draw.choice(["Naver", "naver", "meta", ""])}))
        rows += [event("purchase", user, start + draw.randrange(120) * DAY, revenue=draw.choice([1.5, 2.0, None])) for _ in range(25)]
    # Two visits from one channel with nothing in the 30 days between, around a purchase.
    rows += [event("session_start", "gap", start, params={"source": "x"}), event("session_start", "gap", start + 80 * DAY, params={"source": "x"}),
             event("purchase", "gap", start + 40 * DAY, revenue=3.0)]
    # One user with very many visits.
    rows += [event("session_start", "busy", start + i * DAY // 100, params={"source": "ab"[i // 500 % 2]}) for i in range(5000)]
    rows += [event("purchase", "busy", start + i * DAY, revenue=1.0) for i in range(0, 60, 3)]
    rows += rows[:5]
    found = channels.conversion_paths(spark.createDataFrame(rows, WEB_EVENTS)).collect()
    assert {r.path: (r.steps, r.purchases, r.buyers, round(r.revenue, 6)) for r in found} == paths_by_brute_force(rows)


def test_spend_differences_add_up(spark):
    day = dt.date(2026, 10, 1)
    spend = spark.createDataFrame([(day, "1", "meta", 100.0, 5, 1), (day, "1", "meta", 100.0, 5, 1), (day, "2", "meta", None, None, 1),
                                   (day, "4", "other", 9.0, 1, 1)],
                                  "event_date date, ad_id string, platform string, spend_krw double, clicks long, loaded_at int")
    insights = spark.createDataFrame([(day, "1", 30.0, 2), (day, "1", 40.0, None), (day, "3", 7.0, 1)],
                                     "event_date date, ad_id string, spend_krw double, clicks long")
    rows = channels.reconcile_spend(spend, insights)
    assert {r.ad_id: tuple(r)[2:] for r in rows.collect()} == {
        "1": ("both", 100.0, 70.0, 30.0, 5, 2), "2": ("spend_only", 0.0, None, 0.0, 0, None),
        "3": ("insights_only", None, 7.0, -7.0, None, 1)}
    days = channels.reconciliation_by_day(rows).collect()
    assert [tuple(r) for r in days] == [(d, 1, 1, 1, 100.0, 77.0, 23.0) for d in (day, None)]


def test_period_comparison_takes_any_period_and_shift(spark):
    columns = ("event_date date, utm_source string, spend_krw double, ga_revenue double, clicks long, impressions long, "
               "acquired_users long, purchases long, platform_revenue double, sessions long, users long, add_to_carts long")
    row = lambda day, spend, clicks: (dt.date(2026, 10, day), "meta", spend, None, clicks, 0, 0, 0, 0.0, 0, 0, 0)
    mart = spark.createDataFrame([row(10, 100.0, 4), row(8, 50.0, 4), row(7, 30.0, 0), row(1, 999.0, 1)], columns)
    got = {r.metric: tuple(r)[2:] for r in channels.channel_comparison(mart, "2026-10-09", "2026-10-10", shift=2).collect()}
    assert got["spend_krw"] == (100.0, 80.0, 25.0, "up", True)
    assert got["cpc"] == (25.0, 20.0, 25.0, "up", False)
    assert got["roas"] == (0.0, 0.0, None, "flat", None)
    got = {r.metric: tuple(r)[2:] for r in channels.channel_comparison(mart, "2026-10-09", "2026-10-10", shift=5).collect()}
    assert got["cpc"] == (25.0, 0.0, None, "new", None)


def test_referral_sessions_are_users_and_ids(spark):
    # Two users whose sessions share an id are two sessions with a cart.
    rows = [event("add_to_cart", user, micros(2026, 10, 30), sid=7, params={"source": "s", "medium": "m"}) for user in ("u", "v")]
    row = web.referral_channels(spark.createDataFrame(rows, WEB_EVENTS), "2026-10-30").first()
    assert (row.sessions, row.add_to_cart_sessions, row.purchase_sessions) == (1, 2, 0)


def test_a_failing_report_keeps_its_file_and_the_others_go_on(spark, tmp_out):
    day = dt.date(2026, 10, 1)
    good = spark.createDataFrame([(day, 1, None), (day + dt.timedelta(1), 2, "x")], "event_date date, n int, note string")
    bad = good.withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))
    plain = spark.createDataFrame([], "n int")
    sinks.export_json(good.limit(1), f"{tmp_out}/broken.json", ["n"])
    sinks.export_json(good.limit(1), f"{tmp_out}/unplanned.json", ["n"])
    rows = export_reports(spark, {"good": lambda: good, "broken": lambda: bad, "unplanned": lambda: good.select("missing"),
                                  "plain": lambda: plain}, tmp_out).collect()
    assert [tuple(r)[:5] for r in rows] == [
        ("good", "written", 2, day, day + dt.timedelta(1)), ("broken", "failed", None, None, None),
        ("unplanned", "failed", None, None, None), ("plain", "written", 0, None, None)]
    read = lambda name: [json.loads(line) for part in sorted(glob.glob(f"{tmp_out}/{name}.json/part-*")) for line in open(part)]
    assert read("good") == [{"event_date": "2026-10-01", "n": 1, "note": None}, {"event_date": "2026-10-02", "n": 2, "note": "x"}]
    assert len(read("broken")) == len(read("unplanned")) == 1


def test_a_second_spend_load_rewrites_only_its_dates(spark, sf0001, tmp_out):
    path = f"{tmp_out}/ad_spend"
    first = sorted(map(repr, jobs.load_ad_spend(spark, sf0001, path).collect()))
    folders = lambda: {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{path}/event_date=*")}
    before = folders()
    assert sorted(map(repr, jobs.load_ad_spend(spark, sf0001, path).collect())) == first
    after = folders()
    fetched = {f"event_date={r[0]}" for r in ingest.normalize_ad_spend(read_table(spark, sf0001, "ad_payloads")).select("event_date").distinct().collect()}
    assert before.keys() == after.keys() and fetched < before.keys()
    assert {day for day in before if before[day] != after[day]} == fetched
