-- Last week's age-gender audiences and placements ranked by platform ROAS.
WITH d AS (
  SELECT 'age_gender' AS kind, age_bracket || ' ' || gender AS segment,
         SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw, SUM(COALESCE(revenue, 0))::DOUBLE AS revenue,
         CAST(SUM(COALESCE(purchases, 0)) AS BIGINT) AS purchases
  FROM {{creative_demographics}} x
  WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
  GROUP BY age_bracket, gender HAVING SUM(COALESCE(spend_krw, 0)) >= 5000
), p AS (
  SELECT 'placement' AS kind, placement AS segment,
         SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw, SUM(COALESCE(revenue, 0))::DOUBLE AS revenue,
         CAST(SUM(COALESCE(purchases, 0)) AS BIGINT) AS purchases
  FROM {{creative_placement}} y
  WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
  GROUP BY placement HAVING SUM(COALESCE(spend_krw, 0)) >= 3000 AND placement <> 'unknown - unknown'
), u AS (SELECT *, revenue / NULLIF(spend_krw, 0) AS roas FROM (SELECT * FROM d UNION ALL SELECT * FROM p))
SELECT kind, segment,
       row_number() OVER (PARTITION BY kind ORDER BY roas DESC NULLS LAST, spend_krw DESC, segment) AS rank,
       spend_krw, revenue, purchases, roas
FROM u
