-- Four campaign leaderboards over the campaign rollup.
WITH c AS (SELECT * FROM {{campaign_rollup}} r),
b AS (
  SELECT 'top_roas' AS board, row_number() OVER (ORDER BY roas DESC, campaign_name) AS rank, campaign_name, roas AS value, cost, roas FROM c WHERE cost > 5000
  UNION ALL SELECT 'high_cpc', row_number() OVER (ORDER BY cpc DESC, campaign_name), campaign_name, cpc, cost, roas FROM c WHERE cost > 3000 AND cpc > 2000
  UNION ALL SELECT 'low_cvr', row_number() OVER (ORDER BY cvr ASC, campaign_name), campaign_name, cvr, cost, roas FROM c WHERE clicks > 50
  UNION ALL SELECT 'high_cvr', row_number() OVER (ORDER BY cvr DESC, campaign_name), campaign_name, cvr, cost, roas FROM c WHERE clicks > 50
)
SELECT * FROM b WHERE rank <= CASE WHEN board = 'high_cvr' THEN 5 ELSE 10 END
