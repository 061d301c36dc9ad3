-- Last week's performance of each appeal tag by creative format, ratios from the sums.
WITH t AS (
  SELECT appeal_tag, creative_type, CAST(MAX(creative_count) AS BIGINT) AS creative_count,
         CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions, COALESCE(SUM(spend_krw), 0)::DOUBLE AS spend_krw,
         CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks, CAST(COALESCE(SUM(meta_purchases), 0) AS BIGINT) AS meta_purchases,
         COALESCE(SUM(meta_purchase_value), 0)::DOUBLE AS meta_purchase_value,
         CAST(COALESCE(SUM(ga_sessions), 0) AS BIGINT) AS ga_sessions,
         CAST(COALESCE(SUM(ga_add_to_cart), 0) AS BIGINT) AS ga_add_to_cart,
         CAST(COALESCE(SUM(ga_purchases), 0) AS BIGINT) AS ga_purchases, COALESCE(SUM(ga_revenue), 0)::DOUBLE AS ga_revenue
  FROM {{creative_appeal}} c WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
  GROUP BY appeal_tag, creative_type
)
SELECT *, COALESCE(clicks / NULLIF(impressions::DOUBLE, 0), 0) * 100 AS ctr_pct,
       COALESCE(spend_krw / NULLIF(clicks, 0), 0) AS cpc_krw, COALESCE(spend_krw * 1000 / NULLIF(impressions, 0), 0) AS cpm_krw,
       COALESCE(meta_purchase_value / NULLIF(spend_krw, 0), 0) AS meta_roas, COALESCE(ga_revenue / NULLIF(spend_krw, 0), 0) AS ga_roas,
       COALESCE(ga_purchases / NULLIF(ga_sessions::DOUBLE, 0), 0) * 100 AS ga_cvr_pct, spend_krw / NULLIF(ga_purchases, 0) AS ga_cac_krw
FROM t
