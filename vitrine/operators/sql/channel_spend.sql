-- Paid-social spend beside site sessions and revenue per day, channel and campaign.
WITH g AS (
  SELECT event_date,
         CASE WHEN lower(source) IN ('meta_asc', 'meta', 'facebook', 'facebook.com', 'm.facebook.com') THEN 'meta'
              WHEN contains(lower(source), 'google') THEN 'google'
              WHEN contains(lower(source), 'naver') THEN 'naver'
              WHEN contains(lower(source), 'kakao') THEN 'kakao'
              WHEN contains(lower(source), 'tiktok') THEN 'tiktok'
              ELSE lower(source) END AS source_norm,
         lower(campaign) AS campaign_norm,
         SUM(users) AS users, SUM(sessions) AS sessions, SUM(add_to_carts) AS add_to_carts,
         SUM(checkouts) AS checkouts, SUM(purchases) AS purchases, SUM(revenue) AS ga_revenue,
         MIN(campaign) AS ga_campaign
  FROM {{channel_sessions}} cs
  WHERE event_date >= DATE '2026-08-03'
  GROUP BY 1, 2, 3
), s AS (
  SELECT a.event_date, 'meta' AS source_norm, COALESCE(lower(m.ga_campaign), lower(a.utm_campaign)) AS campaign_norm,
         a.platform, a.utm_campaign AS meta_campaign,
         SUM(a.impressions) AS impressions, SUM(a.clicks) AS clicks, SUM(a.spend_krw) AS spend_krw,
         SUM(a.platform_conversions) AS platform_conversions, SUM(a.platform_revenue) AS platform_revenue
  FROM (SELECT DISTINCT * FROM ad_spend) a LEFT JOIN campaign_map m ON a.utm_campaign = m.meta_campaign
  WHERE a.platform = 'meta' AND a.event_date >= DATE '2026-08-03'
  GROUP BY 1, 2, 3, 4, 5
)
SELECT COALESCE(g.event_date, s.event_date) AS event_date, COALESCE(g.source_norm, s.source_norm) AS utm_source,
       s.meta_campaign, g.ga_campaign, COALESCE(g.campaign_norm, s.campaign_norm) AS utm_campaign, s.platform,
       CAST(s.impressions AS BIGINT) AS impressions, CAST(s.clicks AS BIGINT) AS clicks, s.spend_krw,
       CAST(s.platform_conversions AS BIGINT) AS platform_conversions, s.platform_revenue,
       CAST(g.users AS BIGINT) AS users, CAST(g.sessions AS BIGINT) AS sessions,
       CAST(g.add_to_carts AS BIGINT) AS add_to_carts, CAST(g.checkouts AS BIGINT) AS checkouts,
       CAST(g.purchases AS BIGINT) AS purchases, g.ga_revenue, CAST(g.users AS BIGINT) AS acquired_users,
       round(CAST(s.spend_krw::DOUBLE / NULLIF(s.clicks, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cpc,
       round(CAST(s.spend_krw::DOUBLE / NULLIF(s.impressions, 0) * 1000 AS DECIMAL(38, 10)), 0)::DOUBLE AS cpm,
       round(CAST(s.clicks * 100.0 / NULLIF(s.impressions, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS ctr_pct,
       round(CAST(s.spend_krw::DOUBLE / NULLIF(g.users, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cac_krw,
       round(CAST(s.spend_krw::DOUBLE / NULLIF(g.purchases, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cpa_krw,
       round(CAST(g.ga_revenue / NULLIF(s.spend_krw::DOUBLE, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS roas,
       round(CAST(s.platform_revenue::DOUBLE / NULLIF(s.spend_krw::DOUBLE, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS platform_roas,
       round(CAST(g.purchases * 100.0 / NULLIF(s.clicks, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS click_to_purchase_pct,
       round(CAST(g.ga_revenue / NULLIF(g.users, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS ltv_estimate_krw,
       round(CAST((g.ga_revenue / NULLIF(g.users, 0)) / NULLIF(s.spend_krw::DOUBLE / NULLIF(g.users, 0), 0)
                  AS DECIMAL(38, 10)), 2)::DOUBLE AS ltv_cac_ratio
FROM g FULL OUTER JOIN s ON g.event_date = s.event_date AND g.source_norm = s.source_norm
                         AND g.campaign_norm = s.campaign_norm
