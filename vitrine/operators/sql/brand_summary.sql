-- Daily search-ad totals and entity counts per brand and campaign type.
SELECT event_date, brand, campaign_type,
       COUNT(DISTINCT campaign_id) AS campaigns,
       COUNT(DISTINCT adgroup_id) AS adgroups,
       COUNT(DISTINCT keyword_id) AS keywords,
       CAST(COALESCE(SUM(impressions) FILTER (WHERE grain = 'campaign'), 0) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(clicks) FILTER (WHERE grain = 'campaign'), 0) AS BIGINT) AS clicks,
       COALESCE(SUM(cost_krw) FILTER (WHERE grain = 'campaign'), 0)::DOUBLE AS cost_krw,
       CAST(COALESCE(SUM(conversions) FILTER (WHERE grain = 'campaign'), 0) AS BIGINT) AS conversions,
       COALESCE(SUM(conversion_value) FILTER (WHERE grain = 'campaign'), 0)::DOUBLE AS revenue,
       COALESCE(SUM(clicks) FILTER (WHERE grain = 'campaign'), 0) * 100.0
         / NULLIF(COALESCE(SUM(impressions) FILTER (WHERE grain = 'campaign'), 0), 0) AS ctr_pct,
       COALESCE(SUM(cost_krw) FILTER (WHERE grain = 'campaign'), 0)
         / NULLIF(COALESCE(SUM(clicks) FILTER (WHERE grain = 'campaign'), 0), 0) AS cpc_krw,
       COALESCE(SUM(cost_krw) FILTER (WHERE grain = 'campaign'), 0)
         / NULLIF(COALESCE(SUM(conversions) FILTER (WHERE grain = 'campaign'), 0), 0) AS cpa_krw,
       COALESCE(SUM(conversion_value) FILTER (WHERE grain = 'campaign'), 0)
         / NULLIF(COALESCE(SUM(cost_krw) FILTER (WHERE grain = 'campaign'), 0), 0) AS roas
FROM search_ads
WHERE event_date BETWEEN DATE '2026-08-03' AND DATE '2026-11-01'
GROUP BY event_date, brand, campaign_type
