"""Declared schemas of the landed API payloads.

Payload pages are parsed with these schemas instead of schema inference,
so a new or missing field never changes a column's type between loads.
Numbers arrive as JSON strings and are cast by the loaders.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

ACTION_LIST = T.ArrayType(T.StructType([
    T.StructField("action_type", S),
    T.StructField("value", S),
]))

INSIGHT_RECORD = T.StructType(
    [T.StructField(name, S) for name in (
        "date_start", "date_stop", "account_id", "account_name", "account_currency",
        "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name",
        "impressions", "reach", "frequency", "clicks", "inline_link_clicks", "spend",
        "cpc", "cpm", "ctr")]
    + [T.StructField(name, ACTION_LIST) for name in (
        "actions", "action_values", "video_p25_watched_actions",
        "video_p50_watched_actions", "video_p75_watched_actions",
        "video_p100_watched_actions", "video_play_actions",
        "video_avg_time_watched_actions")]
)

_CALL_TO_ACTION = T.StructType([
    T.StructField("type", S),
    T.StructField("value", T.StructType([T.StructField("link", S)])),
])

_TEXT_LIST = T.ArrayType(T.StructType([T.StructField("text", S)]))

CREATIVE = T.StructType([
    T.StructField("id", S),
    T.StructField("body", S),
    T.StructField("title", S),
    T.StructField("image_url", S),
    T.StructField("thumbnail_url", S),
    T.StructField("video_id", S),
    T.StructField("object_type", S),
    T.StructField("object_story_spec", T.StructType([
        T.StructField("link_data", T.StructType([
            T.StructField("message", S),
            T.StructField("name", S),
            T.StructField("description", S),
            T.StructField("link", S),
            T.StructField("picture", S),
            T.StructField("call_to_action", _CALL_TO_ACTION),
        ])),
        T.StructField("video_data", T.StructType([
            T.StructField("message", S),
            T.StructField("title", S),
            T.StructField("link_description", S),
            T.StructField("image_url", S),
            T.StructField("video_id", S),
            T.StructField("call_to_action", _CALL_TO_ACTION),
        ])),
    ])),
    T.StructField("asset_feed_spec", T.StructType([
        T.StructField("bodies", _TEXT_LIST),
        T.StructField("titles", _TEXT_LIST),
        T.StructField("descriptions", _TEXT_LIST),
        T.StructField("call_to_action_types", T.ArrayType(S)),
        T.StructField("link_urls", T.ArrayType(T.StructType([
            T.StructField("website_url", S)]))),
    ])),
])

AD_RECORD = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("status", S),
    T.StructField("effective_status", S),
    T.StructField("url_tags", S),
    T.StructField("adset_id", S),
    T.StructField("campaign_id", S),
    T.StructField("adset", T.StructType([T.StructField("name", S)])),
    T.StructField("campaign", T.StructType([T.StructField("name", S)])),
    T.StructField("creative", CREATIVE),
])


def page_schema(record: T.StructType) -> T.StructType:
    """A paged API response: ``{"data": [record, …], "paging": {…}}``."""
    return T.StructType([
        T.StructField("data", T.ArrayType(record)),
        T.StructField("paging", T.StructType([T.StructField("next", S)])),
    ])

#: Every field of the search-ad API's entity lists and stat responses.
SEARCH_RECORD = T.StructType([T.StructField(name, S) for name in (
    "nccCampaignId", "name", "campaignTp", "status", "nccAdgroupId", "nccKeywordId", "keyword", "bidAmt",
    "dateStart", "date", "searchKeyword", "impCnt", "clkCnt", "salesAmt", "purchaseCcnt", "purchaseConvAmt",
    "ccnt", "convAmt", "ctr", "cpc", "avgRnk")])
