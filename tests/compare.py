"""Frame comparison for Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("web_events", "ad_spend", "ad_payloads", "ad_insights", "ad_insight_breakdowns",
          "creatives", "search_ads", "search_batches", "library_ads", "lexicon", "campaign_map")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return ",".join(str(_norm(x)) for x in list(v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = v.isoformat()
        if text.endswith("T00:00:00"):
            return text[:10]
        return text
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(float(v), 4)) if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (2, str(v)) for v in row)


def assert_same(spark_df, duck_df: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(duck_df), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for col, va, vb in zip(got.columns, ra, rb):
            if isinstance(va, (int, float)) and isinstance(vb, (int, float)) \
                    and not isinstance(va, bool) and not isinstance(vb, bool):
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), \
                    f"{col}: {va} != {vb} in {ra} / {rb}"
            else:
                assert va == vb, f"{col}: {va!r} != {vb!r} in {ra} / {rb}"
