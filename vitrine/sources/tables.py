"""Readers for the stored tables and the landed payload pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.schemas import AD_RECORD, INSIGHT_RECORD, SEARCH_RECORD, page_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of a data directory (one Parquet dataset per table)."""
    return spark.read.parquet(table_path(data_dir, name))


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_shards(df: DataFrame, start=None, end=None,
                  include_intraday: bool = False) -> DataFrame:
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        df = df.filter(F.col("shard_date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("shard_date") <= F.lit(end))
    if not include_intraday:
        df = df.filter(~F.col("is_intraday"))
    return df


def read_payload_records(payloads: DataFrame, endpoint: str,
                         record: T.StructType | None = None) -> DataFrame:
    """Records of one endpoint's landed pages, one row per record.

    Each page's JSON body is parsed with a declared schema and its ``data``
    array exploded; the page's ``fetched_at`` and ``account_id`` stay on
    every record.  Pages are independent, so this is a narrow, fully
    parallel transformation.
    """
    if record is None:
        record = {"insights": INSIGHT_RECORD, "ads": AD_RECORD}[endpoint]
    pages = payloads.filter(F.col("endpoint") == endpoint).select(
        "fetched_at", F.col("account_id").alias("page_account_id"),
        F.from_json("body", page_schema(record)).alias("page"))
    return pages.select("fetched_at", "page_account_id",
                        F.explode(F.col("page.data")).alias("r")).select(
        "fetched_at", "page_account_id", "r.*")


def read_search_records(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Records of one endpoint's landed search-ad responses with the request they answer:
    fetched_at, brand, customer_id, entity_id, since and until.

    A response is a list of records or holds one under ``data``; a failed request has
    none.  A request landed twice counts once.
    """
    answers = payloads.filter(F.col("endpoint") == endpoint).drop("endpoint").distinct()
    plain = F.from_json("body", T.ArrayType(SEARCH_RECORD))
    paged = F.from_json("body", page_schema(SEARCH_RECORD))["data"]
    records = F.when(F.ltrim("body").startswith("["), plain).otherwise(paged)
    return answers.select("fetched_at", "brand", "customer_id", "entity_id", "since", "until",
                          F.explode(records).alias("r")).select("*", "r.*").drop("r")
