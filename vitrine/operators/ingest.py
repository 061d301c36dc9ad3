"""Ingest transforms: landed API pages to typed tables.

Each page body is parsed with a declared schema and its records exploded
(:func:`vitrine.sources.tables.read_payload_records`); every field is then
normalised with built-in expressions — ``try_cast`` for number strings,
higher-order ``filter``/``aggregate`` for action lists, ``split`` and
``transform`` for URL tags — so no record leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.config import FX_TO_KRW
from vitrine.functions import pct
from vitrine.sources.schemas import INSIGHT_RECORD
from vitrine.sources.sinks import latest_per_key
from vitrine.sources.tables import read_payload_records, read_search_records

PURCHASE_ACTIONS = ("purchase", "omni_purchase", "offsite_conversion.fb_pixel_purchase")
PIXEL_PURCHASE = "offsite_conversion.fb_pixel_purchase"
ONSITE_PURCHASE = "onsite_web_purchase"


def _strip(c: Column) -> Column:
    """Trim white space at both ends (tabs and new lines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def int_part(c: Column) -> Column:
    """Integer part of a number string; NULL when it is no number or too large."""
    return c.try_cast("double").try_cast("long")


def num(c: Column) -> Column:
    """A finite number string's value; NULL for anything an amount cannot hold."""
    value = c.try_cast("double")
    return F.when(F.abs(value) < 1e18, value)


# I2 ------------------------------------------------------------------------

def utm_pairs(tags: Column) -> Column:
    """url_tags as an array of (key, value): split on '&', pairs holding
    '=' only, split at the first '=', trimmed, keys lower-cased."""
    pairs = F.filter(F.split(F.coalesce(tags, F.lit("")), "&"), lambda p: F.instr(p, "=") > 0)
    return F.transform(pairs, lambda p: F.struct(
        F.lower(_strip(F.substring_index(p, "=", 1))).alias("k"),
        _strip(F.substring(p, F.instr(p, "=") + 1, F.lit(1 << 30))).alias("v")))


def utm_value(pairs: Column, key: str) -> Column:
    """Value of the last pair named ``key`` (the last repeat wins)."""
    return F.try_element_at(F.filter(pairs, lambda kv: kv["k"] == F.lit(key)), F.lit(-1))["v"]


def parse_utm_tags(ads: DataFrame) -> DataFrame:
    """Per ad id: utm_source, utm_medium, utm_campaign from its url_tags."""
    pairs = utm_pairs(F.col("url_tags"))
    return ads.select(F.col("id").alias("ad_id"),
                      utm_value(pairs, "utm_source").alias("utm_source"),
                      utm_value(pairs, "utm_medium").alias("utm_medium"),
                      utm_value(pairs, "utm_campaign").alias("utm_campaign"))


# I3, I5 --------------------------------------------------------------------

def sum_actions(actions: Column, types: Sequence[str], integer: bool) -> Column:
    """Sum of the values of actions of the given types; unparsable skipped."""
    picked = F.filter(actions, lambda a: a["action_type"].isin(*types))
    vals = F.transform(picked, lambda a: int_part(a["value"]) if integer else num(a["value"]))
    zero = F.lit(0).cast("long") if integer else F.lit(0.0)
    return F.aggregate(F.coalesce(vals, F.array().cast(f"array<{'long' if integer else 'double'}>")),
                       zero, lambda acc, v: acc + F.coalesce(v, zero))


def first_action(actions: Column, kind: str, integer: bool) -> Column:
    """Value of the first action of one type; NULL when there is none."""
    hit = F.get(F.filter(actions, lambda a: a["action_type"] == F.lit(kind)), 0)
    return F.when(hit.isNotNull(),
                  F.coalesce(int_part(hit["value"]) if integer else num(hit["value"]),
                             F.lit(0) if integer else F.lit(0.0)))


def pick_actions(actions: Column, priority: Sequence[str], integer: bool) -> Column:
    """First action of the first type present in ``priority``, else 0."""
    zero = F.lit(0).cast("long") if integer else F.lit(0.0)
    return F.coalesce(*[first_action(actions, k, integer) for k in priority], zero)


def sum_values(actions: Column) -> Column:
    """Sum of the integer parts of every value in an action list."""
    return sum_actions(F.transform(actions, lambda a: F.struct(F.lit("x").alias("action_type"),
                                                               a["value"].alias("value"))),
                       ("x",), integer=True)


def _distinct_records(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Records repeated across pages count once; the copy from the latest
    page keeps its fetch time."""
    return latest_per_key(records, list(key), "fetched_at")


# I4 ------------------------------------------------------------------------

SPEND_COLUMNS = ["event_date", "platform", "account_id", "account_name", "campaign_id",
                 "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name", "utm_source",
                 "utm_medium", "utm_campaign", "impressions", "clicks", "spend_krw",
                 "spend_original", "currency", "platform_conversions", "platform_revenue",
                 "loaded_at"]


def normalize_ad_spend(payloads: DataFrame) -> DataFrame:
    """Spend rows from landed insight and ad pages, with UTM tags attached.

    One row per day and ad: a record that a later page revises counts with its latest
    figures only, so spend is never added twice."""
    ins = _distinct_records(read_payload_records(payloads, "insights").drop("page_account_id"),
                            ["date_start", "ad_id"])
    ads = _distinct_records(read_payload_records(payloads, "ads")
                            .select("id", "url_tags", "fetched_at"), ["id"])
    utm = parse_utm_tags(ads)
    j = ins.join(utm, "ad_id", "left")
    dec = "decimal(38,9)"
    spend = F.coalesce(F.col("spend").try_cast(dec), F.lit(0).cast(dec))
    return j.select(
        F.to_date("date_start").alias("event_date"), F.lit("meta").alias("platform"),
        "account_id", "account_name", "campaign_id", "campaign_name", "adset_id",
        "adset_name", "ad_id", "ad_name",
        F.coalesce(F.nullif(F.col("utm_source"), F.lit("")), F.lit("facebook")).alias("utm_source"),
        F.coalesce(F.nullif(F.col("utm_medium"), F.lit("")), F.lit("cpc")).alias("utm_medium"),
        F.coalesce(F.nullif(F.col("utm_campaign"), F.lit("")), F.col("campaign_name"))
        .alias("utm_campaign"),
        F.coalesce(int_part(F.col("impressions")), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(int_part(F.col("clicks")), F.lit(0)).cast("long").alias("clicks"),
        spend.alias("spend_krw"), spend.alias("spend_original"), F.lit("KRW").alias("currency"),
        sum_actions(F.col("actions"), PURCHASE_ACTIONS, integer=True).alias("platform_conversions"),
        sum_actions(F.col("action_values"), PURCHASE_ACTIONS, integer=False).cast(dec)
        .alias("platform_revenue"),
        F.col("fetched_at").alias("loaded_at"))


# I6 ------------------------------------------------------------------------

INSIGHT_COLUMNS = ["event_date", "date_end", "ad_id", "ad_name", "adset_id", "adset_name",
                   "campaign_id", "campaign_name", "impressions", "reach", "frequency", "clicks",
                   "inline_link_clicks", "spend_original", "spend_krw", "currency", "cpc", "cpm",
                   "ctr", "meta_purchases", "meta_purchase_value", "meta_add_to_cart",
                   "meta_initiate_checkout", "meta_view_content", "video_p25", "video_p50",
                   "video_p75", "video_p100", "video_avg_watch_sec"]


def _typed_insights(ad_name: Column, fx: float) -> list[Column]:
    """The insight columns from API records: missing numbers are 0, amounts in other
    currencies are converted."""
    krw = F.col("account_currency") == "KRW"

    def to_krw(c):
        return F.when(krw, c).otherwise(c * F.lit(fx))

    def i0(c):
        return F.coalesce(int_part(F.col(c)), F.lit(0)).cast("long")

    def d0(c):
        return F.coalesce(num(F.col(c)), F.lit(0.0))

    spend = d0("spend")
    value = pick_actions(F.col("action_values"), (PIXEL_PURCHASE, ONSITE_PURCHASE), False)
    return [
        F.to_date("date_start").alias("event_date"), F.to_date("date_stop").alias("date_end"),
        F.col("ad_id"), ad_name.alias("ad_name"),
        *map(F.col, ("adset_id", "adset_name", "campaign_id", "campaign_name")),
        i0("impressions").alias("impressions"), i0("reach").alias("reach"),
        d0("frequency").alias("frequency"), i0("clicks").alias("clicks"),
        i0("inline_link_clicks").alias("inline_link_clicks"),
        spend.alias("spend_original"), to_krw(spend).alias("spend_krw"),
        F.col("account_currency").alias("currency"),
        d0("cpc").alias("cpc"), d0("cpm").alias("cpm"), d0("ctr").alias("ctr"),
        pick_actions(F.col("actions"), (PIXEL_PURCHASE, ONSITE_PURCHASE), True).alias("meta_purchases"),
        to_krw(value).alias("meta_purchase_value"),
        pick_actions(F.col("actions"), ("add_to_cart",), True).alias("meta_add_to_cart"),
        pick_actions(F.col("actions"), ("initiate_checkout",), True).alias("meta_initiate_checkout"),
        pick_actions(F.col("actions"), ("view_content",), True).alias("meta_view_content"),
        *[sum_values(F.col(f"video_{p}_watched_actions")).alias(f"video_{p}")
          for p in ("p25", "p50", "p75", "p100")],
        sum_values(F.col("video_avg_time_watched_actions")).alias("video_avg_watch_sec")]


def normalize_ad_insights(payloads: DataFrame, fx: float = FX_TO_KRW) -> DataFrame:
    """The typed daily per-ad insight table from landed pages."""
    ins = read_payload_records(payloads, "insights").drop("page_account_id")
    ins = _distinct_records(ins.withColumn("_d", F.col("date_start")), ["_d", "ad_id"]).drop("_d")
    names = _distinct_records(read_payload_records(payloads, "ads")
                              .select(F.col("id").alias("_ad"), F.col("name").alias("_name"),
                                      "fetched_at"), ["_ad"]).drop("fetched_at")
    j = ins.join(names, F.col("ad_id") == F.col("_ad"), "left")
    return j.select(*_typed_insights(F.coalesce(F.nullif(F.col("ad_name"), F.lit("")), F.col("_name")), fx))


#: Columns of the breakdown table and what the API calls them.
DIMENSIONS = {"age_bracket": "age", "gender": "gender", "publisher_platform": "publisher_platform",
              "platform_position": "platform_position", "region": "region", "country": "country"}
BREAKDOWNS = ("age_gender", "placement", "region")
BREAKDOWN_COLUMNS = [*INSIGHT_COLUMNS, "breakdown", *DIMENSIONS]
BREAKDOWN_RECORD = T.StructType([*INSIGHT_RECORD.fields, *(T.StructField(name, T.StringType()) for name in DIMENSIONS.values())])


def normalize_insight_breakdowns(payloads: DataFrame, creatives: DataFrame, fx: float = FX_TO_KRW) -> DataFrame:
    """Typed insight rows split by audience, placement or region, from landed pages.

    A page's endpoint names its breakdown (``insights_age_gender`` and so on), since a record
    may lack its dimension values.  Several rows of one ad, day and cell are all kept, equal
    rows once.  A missing ad name comes from the creatives.
    """
    pages = [read_payload_records(payloads, f"insights_{name}", BREAKDOWN_RECORD).withColumn("breakdown", F.lit(name))
             for name in BREAKDOWNS]
    records = reduce(DataFrame.unionByName, pages)
    names = creatives.groupBy(F.col("ad_id").alias("_ad")).agg(F.max("ad_name").alias("_name"))
    j = records.join(names, F.col("ad_id") == F.col("_ad"), "left")
    name = F.coalesce(F.nullif(F.col("ad_name"), F.lit("")), F.col("_name"), F.col("ad_name"))
    return j.select(*_typed_insights(name, fx), "breakdown",
                    *(F.col(field).alias(column) for column, field in DIMENSIONS.items())).distinct()


# I7 ------------------------------------------------------------------------

CREATIVE_COLUMNS = ["ad_id", "ad_name", "status", "effective_status", "adset_id", "adset_name",
                    "campaign_id", "campaign_name", "creative_id", "image_url", "thumbnail_url",
                    "video_id", "object_type", "body_text", "title_text", "description_text",
                    "call_to_action_type", "landing_url", "synced_at"]


def _first_text(*cols: Column) -> Column:
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def extract_creatives(payloads: DataFrame) -> DataFrame:
    """One creative row per ad from landed ad pages (latest page wins)."""
    ads = read_payload_records(payloads, "ads").drop("page_account_id")
    ads = _distinct_records(ads, ["id"])
    cr = "creative"
    link, video, feed = (f"{cr}.object_story_spec.link_data", f"{cr}.object_story_spec.video_data",
                         f"{cr}.asset_feed_spec")

    def c(path):
        return F.col(path)

    def feed_text(arr):
        return F.get(c(f"{feed}.{arr}"), 0)["text"]

    return ads.select(
        F.col("id").alias("ad_id"), F.col("name").alias("ad_name"), "status", "effective_status",
        "adset_id", F.col("adset.name").alias("adset_name"), "campaign_id",
        F.col("campaign.name").alias("campaign_name"), c(f"{cr}.id").alias("creative_id"),
        F.coalesce(c(f"{cr}.image_url"), c(f"{cr}.thumbnail_url")).alias("image_url"),
        c(f"{cr}.thumbnail_url").alias("thumbnail_url"), c(f"{cr}.video_id").alias("video_id"),
        c(f"{cr}.object_type").alias("object_type"),
        _first_text(c(f"{cr}.body"), c(f"{link}.message"), c(f"{video}.message"),
                    feed_text("bodies")).alias("body_text"),
        _first_text(c(f"{cr}.title"), c(f"{link}.name"), c(f"{video}.title"),
                    feed_text("titles")).alias("title_text"),
        _first_text(c(f"{link}.description"), c(f"{video}.link_description"),
                    feed_text("descriptions")).alias("description_text"),
        _first_text(c(f"{link}.call_to_action.type"), c(f"{video}.call_to_action.type"),
                    F.get(c(f"{feed}.call_to_action_types"), 0)).alias("call_to_action_type"),
        _first_text(c(f"{link}.link"), c(f"{link}.call_to_action.value.link"),
                    c(f"{video}.call_to_action.value.link"),
                    F.get(c(f"{feed}.link_urls"), 0)["website_url"]).alias("landing_url"),
        F.col("fetched_at").alias("synced_at"))


CREATIVE_TEXT_FIELDS = ("body_text", "title_text", "description_text", "call_to_action_type",
                        "landing_url", "image_url")


def creative_fill_audit(creatives: DataFrame,
                        fields: Sequence[str] = CREATIVE_TEXT_FIELDS) -> DataFrame:
    """Fill rate of the creative text fields, to catch extraction regressions."""
    rows = creatives.distinct()

    def filled(f):
        return F.count_if(F.col(f).isNotNull() & (_strip(F.col(f)) != ""))

    one = rows.agg(F.count(F.lit(1)).alias("ads"), *[filled(f).alias(f) for f in fields])
    long = one.select("ads", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])))
    return long.select("field", "ads", "filled", pct("filled", "ads").alias("fill_pct"))


# I8, I9 --------------------------------------------------------------------

SEARCH_COLUMNS = ["event_date", "brand", "customer_id", "campaign_id", "campaign_name",
                  "campaign_type", "adgroup_id", "adgroup_name", "keyword_id", "keyword",
                  "keyword_status", "bid_amt", "impressions", "clicks", "cost_krw", "conversions",
                  "conversion_value", "ctr", "cpc", "avg_rank", "device", "grain"]


def _stat_values(prefix: str = "") -> list[Column]:
    """Typed metrics of a stat response (``salesAmt`` is cost)."""
    def g(name):
        return F.col(f"{prefix}{name}")

    return [
        F.coalesce(int_part(g("impCnt")), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(int_part(g("clkCnt")), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(num(g("salesAmt")), F.lit(0.0)).alias("cost_krw"),
        F.coalesce(int_part(g("purchaseCcnt")), F.lit(0)).cast("long").alias("conversions"),
        F.coalesce(num(g("purchaseConvAmt")), F.lit(0.0)).alias("conversion_value"),
        F.coalesce(num(g("ctr")), F.lit(0.0)).alias("ctr"),
        F.coalesce(num(g("cpc")), F.lit(0.0)).alias("cpc"),
        F.coalesce(num(g("avgRnk")), F.lit(0.0)).alias("avg_rank"),
    ]


def _one_per_id(entities: DataFrame, ids: Sequence[str]) -> DataFrame:
    """An entity list with each id once.  Copies of an id (a page fetched
    twice, a field missing from one copy) keep, per field, the greatest
    non-NULL value, so joining stats to the list never repeats a stat row.
    A grouped aggregation: combined map-side, however many copies an id has."""
    rest = [c for c in entities.columns if c not in ids]
    return entities.groupBy(*ids).agg(*[F.max(c).alias(c) for c in rest])


#: What identifies one fetch of one customer.
FETCH = ["customer_id", "fetched_at"]


def normalize_search_stats(payloads: DataFrame) -> DataFrame:
    """Campaign-day rows and keyword-period rows of every landed fetch.

    Entity lists and stat responses are matched within their own fetch, so a campaign
    renamed between two fetches keeps each fetch's name and no fetch is left out; the
    rows carry ``fetched_at`` for the range replacement that follows.  Undated campaign
    stats are dropped.  Keyword totals are dated on the first day of their period.
    """
    read = lambda endpoint: read_search_records(payloads, endpoint)
    camp = _one_per_id(read("campaigns").select(*FETCH, "brand", "nccCampaignId", "name", "campaignTp"),
                       [*FETCH, "nccCampaignId"]).select(
        *FETCH, "brand", F.col("nccCampaignId").alias("campaign_id"),
        F.coalesce(F.col("name"), F.lit("(unnamed)")).alias("campaign_name"),
        F.coalesce(F.col("campaignTp"), F.lit("UNKNOWN")).alias("campaign_type"))
    days = read("daily_stats").filter(F.to_date(F.nullif("dateStart", F.lit(""))).isNotNull()) \
        .drop("brand").withColumnRenamed("entity_id", "campaign_id")
    empty = F.lit("")
    campaign_rows = camp.join(days, [*FETCH, "campaign_id"]).select(
        F.to_date("dateStart").alias("event_date"), "brand", "customer_id", "campaign_id",
        "campaign_name", "campaign_type", empty.alias("adgroup_id"), empty.alias("adgroup_name"),
        empty.alias("keyword_id"), empty.alias("keyword"), empty.alias("keyword_status"),
        F.lit(0.0).alias("bid_amt"), *_stat_values(),
        F.lit(None).cast("string").alias("device"), F.lit("campaign").alias("grain"), "fetched_at")
    kws = (_one_per_id(read("keywords").select(*FETCH, F.col("entity_id").alias("adgroup_id"), "nccKeywordId",
                                               "keyword", "status", "bidAmt"),
                       [*FETCH, "adgroup_id", "nccKeywordId"])
           .filter(F.coalesce("nccKeywordId", F.lit("")) != "")
           .select(*FETCH, "adgroup_id", F.col("nccKeywordId").alias("keyword_id"),
                   F.coalesce(F.col("keyword"), F.lit("")).alias("keyword"),
                   F.coalesce(F.col("status"), F.lit("")).alias("keyword_status"),
                   F.coalesce(num(F.col("bidAmt")), F.lit(0.0)).alias("bid_amt")))
    stats = read("keyword_stats").drop("brand", "keyword", "status", "bidAmt") \
        .withColumnRenamed("entity_id", "keyword_id")
    keyword_rows = (camp.join(_adgroups(payloads), [*FETCH, "campaign_id"]).join(kws, [*FETCH, "adgroup_id"])
                    .join(stats, [*FETCH, "keyword_id"])
                    .select(F.col("since").alias("event_date"), "brand", "customer_id",
                            "campaign_id", "campaign_name", "campaign_type", "adgroup_id",
                            "adgroup_name", "keyword_id", "keyword", "keyword_status", "bid_amt",
                            *_stat_values(), F.lit(None).cast("string").alias("device"),
                            F.lit("keyword").alias("grain"), "fetched_at"))
    return campaign_rows.unionByName(keyword_rows).select(*SEARCH_COLUMNS, "fetched_at")


def _adgroups(payloads: DataFrame) -> DataFrame:
    groups = read_search_records(payloads, "adgroups").select(
        *FETCH, F.col("entity_id").alias("campaign_id"), F.col("nccAdgroupId").alias("adgroup_id"), "name")
    return _one_per_id(groups, [*FETCH, "campaign_id", "adgroup_id"]).select(
        *FETCH, "campaign_id", "adgroup_id", F.coalesce(F.col("name"), F.lit("(unnamed)")).alias("adgroup_name"))


def normalize_shopping_terms(payloads: DataFrame) -> DataFrame:
    """Keyword rows (status SEARCH_KW) from every fetch's search-term statistics of
    shopping ad groups.  Alternate field names are accepted, blank terms dropped, and
    undated terms dated on the last day of their period."""
    camp = read_search_records(payloads, "campaigns").filter("campaignTp = 'SHOPPING'")
    camp = _one_per_id(camp.select(*FETCH, "brand", "nccCampaignId", "name"), [*FETCH, "nccCampaignId"]).select(
        *FETCH, "brand", F.col("nccCampaignId").alias("campaign_id"),
        F.coalesce(F.col("name"), F.lit("(unnamed)")).alias("campaign_name"))
    term = F.coalesce(F.nullif(_strip(F.col("searchKeyword")), F.lit("")),
                      F.nullif(_strip(F.col("keyword")), F.lit("")))
    stats = (read_search_records(payloads, "term_stats").drop("brand")
             .withColumnRenamed("entity_id", "adgroup_id").withColumn("term", term).filter("term is not null")
             .withColumns({"purchaseCcnt": F.coalesce("purchaseCcnt", "ccnt"),
                           "purchaseConvAmt": F.coalesce("purchaseConvAmt", "convAmt")}))
    rows = camp.join(_adgroups(payloads), [*FETCH, "campaign_id"]).join(stats, [*FETCH, "adgroup_id"])
    return rows.select(
        F.coalesce(F.to_date(F.nullif("date", F.lit(""))), F.col("until")).alias("event_date"),
        "brand", "customer_id", "campaign_id", "campaign_name", F.lit("SHOPPING").alias("campaign_type"),
        "adgroup_id", "adgroup_name", F.coalesce(F.col("nccKeywordId"), F.lit("")).alias("keyword_id"),
        F.col("term").alias("keyword"), F.lit("SEARCH_KW").alias("keyword_status"),
        F.lit(0.0).alias("bid_amt"), *_stat_values(), F.lit(None).cast("string").alias("device"),
        F.lit("keyword").alias("grain"), "fetched_at").select(*SEARCH_COLUMNS, "fetched_at")
