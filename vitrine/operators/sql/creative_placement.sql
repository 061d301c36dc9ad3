-- Per ad and day: delivery, link, cart and purchase metrics by placement.
WITH b AS (
  SELECT *, COALESCE(publisher_platform, 'unknown') AS pp, COALESCE(platform_position, 'unknown') AS pos
  FROM ad_insight_breakdowns WHERE breakdown = 'placement'
)
SELECT event_date, ad_id, ad_name, campaign_name, adset_name,
       pp AS publisher_platform, pos AS platform_position, pp || ' - ' || pos AS placement,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(reach) AS BIGINT) AS reach,
       CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(inline_link_clicks) AS BIGINT) AS link_clicks,
       SUM(spend_krw) AS spend_krw, CAST(SUM(meta_purchases) AS BIGINT) AS purchases,
       SUM(meta_purchase_value) AS revenue, CAST(SUM(meta_add_to_cart) AS BIGINT) AS add_to_cart,
       CAST(SUM(meta_initiate_checkout) AS BIGINT) AS initiate_checkout,
       SUM(clicks) * 100.0 / NULLIF(SUM(impressions), 0) AS ctr_pct,
       SUM(inline_link_clicks) * 100.0 / NULLIF(SUM(impressions), 0) AS link_ctr_pct,
       SUM(meta_purchases) * 100.0 / NULLIF(SUM(clicks), 0) AS click_cvr_pct,
       SUM(spend_krw) / NULLIF(SUM(clicks), 0) AS cpc_krw,
       SUM(spend_krw) * 1000 / NULLIF(SUM(impressions), 0) AS cpm_krw,
       SUM(spend_krw) / NULLIF(SUM(meta_purchases), 0) AS cpa_krw,
       SUM(meta_purchase_value) / NULLIF(SUM(spend_krw), 0) AS roas
FROM b
GROUP BY 1, 2, 3, 4, 5, 6, 7
