-- Own against market share of each appeal tag, and the gap's label.
WITH c AS (SELECT DISTINCT ad_id, body_text, title_text FROM creatives),
t AS (
  SELECT DISTINCT c.ad_id, x.tag AS appeal_tag FROM c JOIN lexicon x ON x.scope = 'appeal'
   AND regexp_matches(lower(COALESCE(body_text, '') || ' ' || COALESCE(title_text, '')), x.pattern)
), p AS (
  SELECT event_date, ad_id, SUM(spend_krw) AS spend_krw, SUM(ga_revenue) AS ga_revenue
  FROM {{creative_performance}} cp WHERE event_date >= DATE '2026-09-02' GROUP BY event_date, ad_id
), own AS (
  SELECT appeal_tag, COUNT(DISTINCT ad_id) AS own_ad_count, SUM(spend_krw) AS own_spend, SUM(ga_revenue) AS own_revenue
  FROM p JOIN t USING (ad_id) GROUP BY appeal_tag
), mkt AS (
  SELECT appeal_tag, COUNT(DISTINCT ad_id) AS market_ad_count, COUNT(DISTINCT page_name) AS market_advertiser_count
  FROM (SELECT ad_id, page_name, unnest(appeal_tags) AS appeal_tag FROM {{market_winners}} m) GROUP BY appeal_tag
), j AS (
  SELECT COALESCE(own.appeal_tag, mkt.appeal_tag) AS appeal_tag,
         CAST(COALESCE(market_ad_count, 0) AS BIGINT) AS market_ad_count,
         CAST(COALESCE(market_advertiser_count, 0) AS BIGINT) AS market_advertiser_count,
         CAST(COALESCE(own_ad_count, 0) AS BIGINT) AS own_ad_count,
         COALESCE(own_spend, 0)::DOUBLE AS own_spend, COALESCE(own_revenue, 0)::DOUBLE AS own_revenue
  FROM own FULL OUTER JOIN mkt ON own.appeal_tag = mkt.appeal_tag
), s AS (
  SELECT *, COALESCE(own_ad_count * 100.0 / NULLIF(SUM(own_ad_count) OVER (), 0), 0) AS os,
         market_ad_count * 100.0 / NULLIF(SUM(market_ad_count) OVER (), 0) AS ms
  FROM j
), g AS (
  SELECT *, round(CAST(ms - os AS DECIMAL(38, 10)), 1)::DOUBLE AS gap_pct FROM s
)
SELECT appeal_tag, market_ad_count, market_advertiser_count, round(CAST(ms AS DECIMAL(38, 10)), 1)::DOUBLE AS market_share_pct,
       own_ad_count, own_spend, own_revenue, round(CAST(os AS DECIMAL(38, 10)), 1)::DOUBLE AS own_share_pct, gap_pct,
       CASE WHEN gap_pct IS NULL THEN 'BALANCED' WHEN own_ad_count = 0 THEN 'UNTOUCHED' WHEN ms - os > 10 THEN 'UNDERUSED'
            WHEN ms - os < -10 THEN 'OVERUSED' ELSE 'BALANCED' END AS gap_status,
       TIMESTAMP '2026-11-01 00:00:00' AS analyzed_at
FROM g
