"""Revenue model: trends, weekly patterns, holidays, groups, and the forecast's laws.

All series are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import event, frame, micros
from vitrine import jobs
from vitrine.operators import revenue

START = dt.date(2026, 8, 3)  # a Monday
WEEK = (10, 20, 30, 40, 80, 120, 60)
SCHEMA = "channel string, event_date date, actual_revenue double"


def series(channel, value, days=89):
    return [(channel, START + dt.timedelta(days=i), float(value(i))) for i in range(days)]


def forecast(spark, rows, **options):
    history = spark.createDataFrame(rows, SCHEMA)
    model = revenue.fit_revenue_model(history, by=["channel"], **options)
    return {(r.channel, r.event_date): r for r in revenue.revenue_forecast(history, model, **options).collect()}


SHAPES = {"falling": lambda i: 3000 - 8 * i + WEEK[i % 7], "rising": lambda i: 50 + 5 * i + WEEK[i % 7],
          "growing pattern": lambda i: (1 + i / 60) * WEEK[i % 7], "level": lambda i: WEEK[i % 7]}


def test_a_weekly_pattern_on_a_trend_goes_on(spark):
    found = forecast(spark, [row for name, value in SHAPES.items() for row in series(name, value)])
    assert len(found) == 28 * len(SHAPES)
    for (channel, day), row in found.items():
        assert row.forecast == pytest.approx(SHAPES[channel]((day - START).days), rel=0.05)
        assert 0 <= row.lower <= row.forecast <= row.upper
        last = (day - START).days
        while last > 88:
            last -= 7
        assert row.baseline == SHAPES[channel](last)


def test_one_extreme_day_hardly_moves_the_forecast(spark):
    noisy = lambda i: 500 + 2 * i + WEEK[i % 7] + (i * 37) % 23
    names = {f"extreme on {at}": at for at in (0, 40, 67, 88)}  # day 67 is a public holiday
    found = forecast(spark, series("plain", noisy) + [
        row for name, at in names.items() for row in series(name, lambda i, at=at: noisy(i) + 50_000 * (i == at))])
    for (channel, day), row in found.items():
        assert abs(row.forecast - found["plain", day].forecast) <= 100


def test_channels_and_sparse_series(spark):
    alone = forecast(spark, series("one", SHAPES["rising"]))
    rows = series("one", SHAPES["rising"]) + series("never", lambda i: 0) + series("once", lambda i: 900 * (i == 50)) + [
        ("new", START, 5.0)]
    found = forecast(spark, rows)
    assert all(found[key] == row for key, row in alone.items())
    assert all(row.forecast == row.upper == 0 for (channel, _), row in found.items() if channel == "never")
    assert {channel for channel, _ in found} == {"one", "never", "once", "new"}


def test_holidays_have_their_own_level(spark):
    free = [str(START + dt.timedelta(days=i)) for i in (10, 30, 50, 70, 95)]
    value = lambda i: 1000 + WEEK[i % 7] - 600 * (str(START + dt.timedelta(days=i)) in free)
    found = forecast(spark, series("shop", value), holidays=free)
    for (_, day), row in found.items():
        assert row.forecast == pytest.approx(value((day - START).days), rel=0.01)


def test_anomalies_by_group_follow_the_trend(spark):
    noise = lambda i: (i * i * 7919) % 23
    rows = (series("rising", lambda i: 100 + 20 * i + noise(i)) +
            series("spiked", lambda i: 100 + noise(i) + 400 * (i == 45)))
    daily = spark.createDataFrame(rows, SCHEMA)
    model = revenue.fit_revenue_model(daily, 0.9999, ["channel"])
    flagged = revenue.score_revenue(daily, model, ["channel"]).filter("is_anomaly").collect()
    assert [(r.channel, r.event_date) for r in flagged] == [("spiked", START + dt.timedelta(days=45))]


def test_history_counts_final_purchases_once(spark):
    bought = event("purchase", "u1", micros(2026, 10, 28), sid=1, revenue=70.0, source="Google")
    rows = [event("page_view", "u0", micros(2026, 10, 27)), bought, bought,
            event("purchase", "u2", micros(2026, 10, 28), revenue=30.0, source="google"),
            event("purchase", "u3", micros(2026, 10, 29), revenue=9.0, source=""),
            event("purchase", "u4", micros(2026, 10, 29), revenue=1.0, intraday=True),
            event("purchase", "u5", micros(2026, 10, 31), revenue=5.0, source="late")]
    found = {(r.channel, r.event_date.day): r.actual_revenue
             for r in revenue.channel_revenue(frame(spark, rows), "2026-11-01").collect()}
    assert found == {("google", 27): 0, ("google", 28): 100, ("google", 29): 0, ("google", 30): 0,
                     ("(direct)", 27): 0, ("(direct)", 28): 0, ("(direct)", 29): 9, ("(direct)", 30): 0}


def test_no_purchases_give_no_forecast(spark):
    events = frame(spark, [event("page_view", "u", micros(2026, 10, 28))])
    history = revenue.channel_revenue(events)
    assert not revenue.revenue_forecast(history, revenue.fit_revenue_model(history, by=["channel"])).collect()
    assert not revenue.revenue_anomalies(events)[0].collect()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecast_job(spark, tables, request):
    found = jobs.revenue_forecast(spark, request.getfixturevalue(tables))
    assert found.filter("lower < 0 or lower > forecast or forecast > upper or baseline is null").count() == 0
    counts = found.groupBy("channel").agg(F.count_distinct("event_date").alias("days"), F.count("*").alias("rows")).collect()
    assert counts and all(r.days == r.rows == 28 for r in counts)
