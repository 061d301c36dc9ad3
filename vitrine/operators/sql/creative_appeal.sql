-- Daily performance per appeal tag and creative type.
WITH c AS (SELECT DISTINCT ad_id, video_id, image_url, body_text, title_text FROM creatives),
t AS (
  SELECT c.ad_id, x.tag FROM c JOIN lexicon x ON x.scope = 'appeal'
   AND regexp_matches(lower(COALESCE(body_text, '') || ' ' || COALESCE(title_text, '')), x.pattern)
), tagged AS (
  SELECT c.ad_id, CASE WHEN video_id IS NOT NULL THEN 'video' WHEN image_url IS NOT NULL THEN 'image' ELSE 'other' END AS creative_type,
         COALESCE(t.tag, 'unclassified') AS appeal_tag
  FROM c LEFT JOIN (SELECT DISTINCT ad_id, tag FROM t) t USING (ad_id)
), p AS (
  SELECT event_date, ad_id, SUM(impressions) AS impressions, SUM(spend_krw) AS spend_krw, SUM(clicks) AS clicks,
         SUM(meta_purchases) AS meta_purchases, SUM(meta_purchase_value) AS meta_purchase_value,
         SUM(ga_sessions) AS ga_sessions, SUM(ga_add_to_cart) AS ga_add_to_cart, SUM(ga_purchases) AS ga_purchases,
         SUM(ga_revenue) AS ga_revenue
  FROM {{creative_performance}} cp WHERE event_date >= DATE '2026-09-02' GROUP BY event_date, ad_id
), a AS (
  SELECT event_date, appeal_tag, creative_type, COUNT(DISTINCT p.ad_id) AS creative_count,
         CAST(SUM(impressions) AS BIGINT) AS impressions, SUM(spend_krw) AS spend_krw, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(meta_purchases) AS BIGINT) AS meta_purchases, SUM(meta_purchase_value) AS meta_purchase_value,
         CAST(SUM(ga_sessions) AS BIGINT) AS ga_sessions, CAST(SUM(ga_add_to_cart) AS BIGINT) AS ga_add_to_cart,
         CAST(SUM(ga_purchases) AS BIGINT) AS ga_purchases, SUM(ga_revenue) AS ga_revenue
  FROM p JOIN tagged USING (ad_id) GROUP BY 1, 2, 3
)
SELECT event_date, appeal_tag, creative_type, creative_count, impressions, spend_krw, clicks,
       clicks * 100.0 / NULLIF(impressions, 0) AS ctr_pct, spend_krw / NULLIF(clicks, 0) AS cpc_krw,
       spend_krw * 1000 / NULLIF(impressions, 0) AS cpm_krw, meta_purchases, meta_purchase_value,
       meta_purchase_value / NULLIF(spend_krw, 0) AS meta_roas, ga_sessions, ga_add_to_cart, ga_purchases, ga_revenue,
       ga_revenue / NULLIF(spend_krw, 0) AS ga_roas, ga_purchases * 100.0 / NULLIF(ga_sessions, 0) AS ga_cvr_pct,
       spend_krw / NULLIF(ga_purchases, 0) AS ga_cac_krw
FROM a
