"""Small web-event tables built in the tests.

Every row here is made up for the tests; ids, times and amounts are
invented and chosen to hit rule boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

PARAM = T.StructType([T.StructField("key", T.StringType()),
                      T.StructField("value", T.StructType([
                          T.StructField("string_value", T.StringType()),
                          T.StructField("int_value", T.LongType())]))])
PROP = T.StructType([T.StructField("key", T.StringType()),
                     T.StructField("value", T.StructType([
                         T.StructField("string_value", T.StringType())]))])

WEB_EVENTS = T.StructType([
    T.StructField("shard_date", T.DateType()),
    T.StructField("is_intraday", T.BooleanType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("event_params", T.ArrayType(PARAM)),
    T.StructField("user_properties", T.ArrayType(PROP)),
    T.StructField("traffic_source", T.StructType([T.StructField(n, T.StringType())
                                                  for n in ("source", "medium", "name")])),
    T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
    T.StructField("geo", T.StructType([T.StructField(n, T.StringType())
                                       for n in ("country", "region", "city")])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("transaction_id", T.StringType())])),
])

SEOUL = dt.timezone(dt.timedelta(hours=9))


def micros(y, m, d, hh=12, mm=0, ss=0) -> int:
    """Epoch microseconds of a Seoul wall-clock time."""
    return int(dt.datetime(y, m, d, hh, mm, ss, tzinfo=SEOUL).timestamp() * 1_000_000)


def event(name, user, ts, sid=None, revenue=None, intraday=False, params=None, source="google",
          medium="organic", campaign=None, device="mobile", first_touch=None, shard=None):
    local = dt.datetime.fromtimestamp(ts / 1_000_000, SEOUL).date()
    bag = []
    if sid is not None:
        bag.append(("ga_session_id", (None, sid)))
    for k, v in (params or {}).items():
        bag.append((k, (v, None) if isinstance(v, str) else (None, v)))
    ecommerce = (revenue, revenue, 1, f"t-{user}-{ts}") if name == "purchase" else None
    return (shard or local, intraday, local.strftime("%Y%m%d"), ts, name, user, first_touch, bag, [],
            (source, medium, campaign), (device,), ("South Korea", "Seoul", "Seoul"), ecommerce)


def frame(spark, rows):
    return spark.createDataFrame(rows, WEB_EVENTS)
