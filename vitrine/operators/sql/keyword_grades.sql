-- Thirty-day totals per keyword text within its ad group, grade and action.
WITH agg AS (
  SELECT brand, campaign_type, campaign_name, adgroup_name, keyword,
         MIN(CASE WHEN keyword_id <> '' THEN keyword_id END) AS keyword_id,
         CAST(SUM(impressions) AS BIGINT) AS impressions_30d,
         CAST(SUM(clicks) AS BIGINT) AS clicks_30d,
         SUM(cost_krw) AS cost_30d,
         CAST(SUM(conversions) AS BIGINT) AS conversions_30d,
         SUM(conversion_value) AS revenue_30d,
         AVG(avg_rank) AS avg_rank_30d,
         COUNT(DISTINCT event_date) AS active_days_30d
  FROM search_ads
  WHERE event_date >= DATE '2026-10-02' AND keyword IS NOT NULL AND keyword <> ''
  GROUP BY ALL
), r AS (
  SELECT *, revenue_30d / NULLIF(cost_30d, 0) AS roas_30d FROM agg
)
SELECT brand, campaign_type, campaign_name, adgroup_name, keyword, keyword_id, impressions_30d,
       clicks_30d, cost_30d, conversions_30d, revenue_30d, avg_rank_30d, active_days_30d, roas_30d,
       clicks_30d * 100.0 / NULLIF(impressions_30d, 0) AS ctr_pct_30d,
       cost_30d / NULLIF(clicks_30d, 0) AS cpc_30d,
       conversions_30d * 100.0 / NULLIF(clicks_30d, 0) AS cvr_pct_30d,
       CASE WHEN cost_30d = 0 THEN 'INACTIVE'
            WHEN roas_30d >= 5 THEN 'STAR'
            WHEN roas_30d >= 2 THEN 'HEALTHY'
            WHEN cost_30d >= 50000 AND conversions_30d = 0 THEN 'DEAD'
            WHEN roas_30d < 1 THEN 'LOSING'
            ELSE 'MONITORING' END AS keyword_grade,
       CASE WHEN roas_30d >= 5 THEN 'RAISE_BID'
            WHEN cost_30d >= 50000 AND conversions_30d = 0 THEN 'EXCLUDE'
            WHEN roas_30d < 1 AND cost_30d >= 20000 THEN 'LOWER_BID'
            WHEN roas_30d >= 2 THEN 'KEEP'
            ELSE 'COLLECT_DATA' END AS recommended_action
FROM r
