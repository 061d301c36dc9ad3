-- Star, healthy, dead, losing, high-CPC and low-CVR keyword lists, top 15 each.
WITH k AS (
  SELECT brand, campaign_name, adgroup_name, keyword, COALESCE(cost_30d, 0) AS cost_30d,
         COALESCE(revenue_30d, 0) AS revenue_30d, COALESCE(roas_30d, 0) AS roas_30d,
         COALESCE(conversions_30d, 0) AS conversions_30d, COALESCE(cpc_30d, 0) AS cpc,
         COALESCE(clicks_30d, 0) AS clicks, COALESCE(cvr_pct_30d, 0) AS cvr
  FROM {{keyword_grades}} g WHERE keyword IS NOT NULL AND keyword <> ''
), s AS (
  SELECT 'star' AS segment, revenue_30d AS by_, * FROM k WHERE roas_30d >= 5 AND conversions_30d >= 2
  UNION ALL SELECT 'healthy', revenue_30d, * FROM k WHERE roas_30d >= 2 AND roas_30d < 5
  UNION ALL SELECT 'dead', cost_30d, * FROM k WHERE cost_30d > 3000 AND roas_30d < 1
  UNION ALL SELECT 'losing', cost_30d, * FROM k WHERE cost_30d > 3000 AND roas_30d >= 1 AND roas_30d < 2
  UNION ALL SELECT 'high_cpc', cost_30d, * FROM k WHERE cpc > 3000 AND roas_30d < 3
  UNION ALL SELECT 'low_cvr', cost_30d, * FROM k WHERE clicks > 50 AND cvr < 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY by_ DESC, keyword, brand, campaign_name, adgroup_name) AS rank
  FROM s
)
SELECT segment, rank, brand, campaign_name, adgroup_name, keyword, cost_30d, revenue_30d, roas_30d,
       CAST(conversions_30d AS BIGINT) AS conversions_30d
FROM r WHERE rank <= 15
