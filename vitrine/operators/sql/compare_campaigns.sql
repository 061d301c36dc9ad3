-- Per campaign type, its two highest-cost campaigns compared on nine metrics.
WITH r AS (SELECT * FROM {{campaign_rollup}} c),
k AS (SELECT *, row_number() OVER (PARTITION BY campaign_type ORDER BY cost DESC, campaign_name) AS o FROM r),
p AS (
  SELECT MIN(campaign_name) FILTER (WHERE o = 1) AS campaign_a, MIN(campaign_name) FILTER (WHERE o = 2) AS campaign_b
  FROM k WHERE o <= 2 GROUP BY campaign_type HAVING COUNT(*) = 2
), j AS (
  SELECT p.campaign_a, p.campaign_b, a.cost AS ac, b.cost AS bc, a.revenue AS ar, b.revenue AS br, a.roas AS ao, b.roas AS bo,
         a.impressions::DOUBLE AS ai, b.impressions::DOUBLE AS bi, a.clicks::DOUBLE AS ak, b.clicks::DOUBLE AS bk,
         a.ctr AS actr, b.ctr AS bctr, a.cpc AS ap, b.cpc AS bp, a.conversions::DOUBLE AS av, b.conversions::DOUBLE AS bv,
         a.cvr AS ae, b.cvr AS be
  FROM p JOIN r a ON a.campaign_name = p.campaign_a JOIN r b ON b.campaign_name = p.campaign_b
), l AS (
  SELECT campaign_a, campaign_b, 'cost' AS metric, ac AS a_value, bc AS b_value FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'revenue', ar, br FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'roas', ao, bo FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'impressions', ai, bi FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'clicks', ak, bk FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'ctr', actr, bctr FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'cpc', ap, bp FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'conversions', av, bv FROM j
  UNION ALL SELECT campaign_a, campaign_b, 'cvr', ae, be FROM j
)
SELECT campaign_a, campaign_b, metric, a_value, b_value,
       CASE WHEN a_value = b_value THEN NULL
            WHEN metric = 'cpc' THEN CASE WHEN a_value < b_value THEN 'a' ELSE 'b' END
            ELSE CASE WHEN a_value > b_value THEN 'a' ELSE 'b' END END AS winner,
       NULL::DOUBLE AS gain
FROM l
UNION ALL
SELECT campaign_a, campaign_b, 'reallocation', ao, bo, CASE WHEN ao > bo THEN 'a' ELSE 'b' END,
       CASE WHEN ao > bo THEN 0.3 * bc * (ao - bo) ELSE 0.3 * ac * (bo - ao) END
FROM j
