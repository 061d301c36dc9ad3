-- Age and gender totals, age × gender cells with row sums, top ten regions (users).
WITH d AS (SELECT age_bracket, gender, region, users::DOUBLE AS v FROM {{demographics}} x
           WHERE event_date BETWEEN DATE '2026-10-02' AND DATE '2026-10-31')
SELECT 'age' AS kind, age_bracket, NULL AS gender, NULL AS region, NULL::BIGINT AS rank, SUM(v) AS value FROM d GROUP BY age_bracket
UNION ALL SELECT 'gender', NULL, gender, NULL, NULL, SUM(v) FROM d GROUP BY gender
UNION ALL SELECT 'cell', age_bracket, gender, NULL, NULL, SUM(v) FROM d GROUP BY age_bracket, gender
UNION ALL SELECT 'age_total', age_bracket, NULL, NULL, NULL, SUM(v) FROM d GROUP BY age_bracket
UNION ALL SELECT 'region', NULL, NULL, region, rank, value FROM (
  SELECT region, SUM(v) AS value, row_number() OVER (ORDER BY SUM(v) DESC, region) AS rank FROM d GROUP BY region
) WHERE rank <= 10
