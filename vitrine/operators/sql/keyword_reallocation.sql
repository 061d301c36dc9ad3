-- Revenue projected from moving dead keywords' spend to star keywords.
WITH k AS (
  SELECT COALESCE(cost_30d, 0) AS cost, COALESCE(roas_30d, 0) AS roas,
         COALESCE(conversions_30d, 0) AS conv, COALESCE(revenue_30d, 0) AS rev
  FROM {{keyword_grades}} g WHERE keyword IS NOT NULL AND keyword <> ''
), a AS (
  SELECT COUNT(*) FILTER (WHERE cost > 3000 AND roas < 1) AS dead_keywords,
         COUNT(*) FILTER (WHERE roas >= 5 AND conv >= 2) AS star_keywords,
         COALESCE(SUM(cost) FILTER (WHERE cost > 3000 AND roas < 1), 0)::DOUBLE AS wasted_cost,
         COALESCE(AVG(roas) FILTER (WHERE roas >= 5 AND conv >= 2), 0)::DOUBLE AS mean_star_roas,
         COALESCE(SUM(rev) FILTER (WHERE roas >= 5 AND conv >= 2), 0)::DOUBLE AS star_revenue
  FROM k
)
SELECT dead_keywords, star_keywords, wasted_cost, mean_star_roas,
       wasted_cost * mean_star_roas AS projected_revenue, star_revenue,
       wasted_cost * mean_star_roas / CASE WHEN star_revenue = 0 THEN 1 ELSE star_revenue END * 100 AS uplift_pct
FROM a
