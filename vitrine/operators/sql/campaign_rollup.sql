-- Totals, ratios and active days per campaign with its revenue rank in its type.
WITH a AS (
  SELECT campaign_name, MIN(campaign_type) AS campaign_type,
         COALESCE(SUM(cost_krw), 0)::DOUBLE AS cost, COALESCE(SUM(revenue), 0)::DOUBLE AS revenue,
         CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
         CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
         CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
         COUNT(DISTINCT event_date) AS active_days
  FROM {{search_performance}} p
  WHERE grain = 'campaign' AND campaign_name IS NOT NULL AND campaign_name <> ''
  GROUP BY campaign_name
)
SELECT *, COALESCE(clicks * 100.0 / NULLIF(impressions, 0), 0) AS ctr,
       COALESCE(cost / NULLIF(clicks, 0), 0) AS cpc, COALESCE(conversions * 100.0 / NULLIF(clicks, 0), 0) AS cvr,
       COALESCE(cost / NULLIF(conversions, 0), 0) AS cpa, COALESCE(revenue / NULLIF(cost, 0), 0) AS roas,
       row_number() OVER (PARTITION BY campaign_type ORDER BY revenue DESC, campaign_name) AS type_rank,
       row_number() OVER (PARTITION BY campaign_type ORDER BY revenue DESC, campaign_name) <= 5 AS top_in_type
FROM a
