-- Top ten known age-gender audiences of last week with a proposal.
WITH a AS (
  SELECT age_bracket, gender, SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend,
         SUM(COALESCE(revenue, 0))::DOUBLE AS revenue, CAST(SUM(COALESCE(purchases, 0)) AS BIGINT) AS purchases
  FROM {{creative_demographics}} x
  WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
    AND age_bracket <> 'unknown' AND gender <> 'unknown'
  GROUP BY age_bracket, gender
), r AS (
  SELECT *, COALESCE(revenue / NULLIF(spend, 0), 0) AS roas FROM a WHERE spend >= 5000
), k AS (SELECT *, row_number() OVER (ORDER BY roas DESC, spend DESC, age_bracket, gender) AS rank FROM r)
SELECT age_bracket, gender, rank, spend, revenue, purchases, roas,
       CASE WHEN roas >= 1 THEN 'expand' WHEN roas >= 0.6 THEN 'hold' ELSE 'split' END AS proposal,
       roas >= 0.8 AS seed
FROM k WHERE rank <= 10
