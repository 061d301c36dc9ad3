-- Creative performance per ad, per ad set and in total over the last week.
WITH p AS (SELECT * FROM {{creative_performance}} cp WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'),
base AS (
  SELECT 'ad' AS level, ad_id, MIN(adset_name) OVER (PARTITION BY ad_id) AS adset_name, * EXCLUDE (ad_id, adset_name) FROM p
  UNION ALL SELECT 'adset', NULL, adset_name, * EXCLUDE (ad_id, adset_name) FROM p
  UNION ALL SELECT 'total', NULL, NULL, * EXCLUDE (ad_id, adset_name) FROM p
), a AS (
  SELECT level, ad_id, adset_name,
         CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS impressions, CAST(MAX(COALESCE(reach, 0)) AS BIGINT) AS reach,
         SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw, CAST(SUM(COALESCE(clicks, 0)) AS BIGINT) AS clicks,
         CAST(SUM(COALESCE(ga_sessions, 0)) AS BIGINT) AS ga_sessions, CAST(SUM(COALESCE(ga_add_to_cart, 0)) AS BIGINT) AS ga_add_to_cart,
         CAST(SUM(COALESCE(ga_checkouts, 0)) AS BIGINT) AS ga_checkouts, CAST(SUM(COALESCE(ga_purchases, 0)) AS BIGINT) AS ga_purchases,
         SUM(COALESCE(ga_revenue, 0))::DOUBLE AS ga_revenue, CAST(SUM(COALESCE(meta_purchases, 0)) AS BIGINT) AS meta_purchases,
         SUM(COALESCE(meta_purchase_value, 0))::DOUBLE AS meta_purchase_value,
         SUM(COALESCE(frequency, 0) * COALESCE(impressions, 0)) AS wf,
         AVG(COALESCE(ga_avg_engagement_sec, 0)) AS avg_engagement_sec
  FROM base GROUP BY level, ad_id, adset_name
)
SELECT level, ad_id, adset_name, impressions, reach, spend_krw, clicks, ga_sessions, ga_add_to_cart, ga_checkouts,
       ga_purchases, ga_revenue, meta_purchases, meta_purchase_value,
       COALESCE(wf / NULLIF(impressions, 0), 0) AS frequency, avg_engagement_sec,
       COALESCE(clicks * 100.0 / NULLIF(impressions, 0), 0) AS ctr_pct, COALESCE(spend_krw / NULLIF(clicks, 0), 0) AS cpc,
       COALESCE(spend_krw * 1000 / NULLIF(impressions, 0), 0) AS cpm, COALESCE(ga_revenue / NULLIF(spend_krw, 0), 0) AS ga_roas,
       COALESCE(meta_purchase_value / NULLIF(spend_krw, 0), 0) AS meta_roas,
       COALESCE(ga_purchases * 100.0 / NULLIF(ga_sessions, 0), 0) AS ga_cvr_pct, spend_krw / NULLIF(ga_purchases, 0) AS ga_cac_krw
FROM a
