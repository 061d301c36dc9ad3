-- The three worst ads per fatigue list, ties by ad_id.
WITH f AS (SELECT * FROM {{creative_fatigue}} c),
l AS (
  SELECT 'critical' AS list, ad_id, ad_name, CAST(fatigue_score AS DOUBLE) AS value, recent_spend,
         row_number() OVER (ORDER BY fatigue_score DESC, ad_id) AS rank
  FROM f WHERE fatigue_grade = 'CRITICAL' AND fatigue_score IS NOT NULL
  UNION ALL
  SELECT 'ctr_drop', ad_id, ad_name, ctr_change_pct, recent_spend,
         row_number() OVER (ORDER BY ctr_change_pct, ad_id)
  FROM f WHERE ctr_change_pct <= -40 AND recent_spend > 50000
  UNION ALL
  SELECT 'cpc_rise', ad_id, ad_name, cpc_change_pct, recent_spend,
         row_number() OVER (ORDER BY cpc_change_pct DESC, ad_id)
  FROM f WHERE cpc_change_pct >= 50 AND recent_spend > 50000
)
SELECT list, CAST(rank AS BIGINT) AS rank, ad_id, ad_name, value, recent_spend FROM l WHERE rank <= 3
