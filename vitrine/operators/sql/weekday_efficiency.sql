-- Weekdays ranked by ROAS of summed revenue and cost.
WITH a AS (
  SELECT CAST(dayofweek(event_date) + 1 AS BIGINT) AS weekday, COUNT(*) AS days,
         COALESCE(SUM(revenue), 0)::DOUBLE AS revenue, COALESCE(SUM(cost_krw), 0)::DOUBLE AS cost
  FROM {{daily_comparison}} d GROUP BY 1
)
SELECT weekday, row_number() OVER (ORDER BY COALESCE(revenue / NULLIF(cost, 0), 0) DESC, weekday) AS rank,
       days, revenue, cost, COALESCE(revenue / NULLIF(cost, 0), 0) AS roas
FROM a
