-- Per ad and day: delivery and purchase metrics by region.
SELECT event_date, ad_id, ad_name, campaign_name, adset_name, COALESCE(region, 'unknown') AS region,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
       SUM(spend_krw) AS spend_krw, CAST(SUM(meta_purchases) AS BIGINT) AS purchases,
       SUM(meta_purchase_value) AS revenue,
       SUM(clicks) * 100.0 / NULLIF(SUM(impressions), 0) AS ctr_pct,
       SUM(meta_purchases) * 100.0 / NULLIF(SUM(clicks), 0) AS click_cvr_pct,
       SUM(meta_purchase_value) / NULLIF(SUM(spend_krw), 0) AS roas
FROM ad_insight_breakdowns
WHERE breakdown = 'region'
GROUP BY 1, 2, 3, 4, 5, 6
