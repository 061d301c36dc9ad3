-- Per ad and day: delivery and purchase metrics by age bracket and gender.
SELECT event_date, ad_id, ad_name, campaign_name, adset_name,
       COALESCE(age_bracket, 'unknown') AS age_bracket, COALESCE(gender, 'unknown') AS gender,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(reach) AS BIGINT) AS reach,
       CAST(SUM(clicks) AS BIGINT) AS clicks, SUM(spend_krw) AS spend_krw,
       CAST(SUM(meta_purchases) AS BIGINT) AS purchases, SUM(meta_purchase_value) AS revenue,
       SUM(clicks) * 100.0 / NULLIF(SUM(impressions), 0) AS ctr_pct,
       SUM(spend_krw) / NULLIF(SUM(clicks), 0) AS cpc_krw,
       SUM(spend_krw) * 1000 / NULLIF(SUM(impressions), 0) AS cpm_krw,
       SUM(meta_purchases) * 100.0 / NULLIF(SUM(clicks), 0) AS click_cvr_pct,
       SUM(meta_purchase_value) / NULLIF(SUM(spend_krw), 0) AS roas,
       SUM(spend_krw) / NULLIF(SUM(meta_purchases), 0) AS cpa_krw
FROM ad_insight_breakdowns
WHERE breakdown = 'age_gender' AND NOT (age_bracket IS NULL AND gender IS NULL)
GROUP BY 1, 2, 3, 4, 5, 6, 7
