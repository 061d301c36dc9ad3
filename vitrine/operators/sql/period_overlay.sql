-- Daily revenue of the latest seven days and the seven before, aligned by position.
WITH d AS (SELECT event_date, SUM(revenue) AS v FROM {{daily_kpi}} k GROUP BY event_date),
l AS (SELECT MAX(event_date) AS L FROM d),
p AS (SELECT row_number() OVER (ORDER BY event_date) AS position, event_date AS primary_date, v AS primary_revenue
      FROM d, l WHERE event_date BETWEEN L - 6 AND L),
b AS (SELECT row_number() OVER (ORDER BY event_date) AS position, event_date AS baseline_date, v AS baseline_revenue
      FROM d, l WHERE event_date BETWEEN L - 13 AND L - 7)
SELECT p.position, primary_date, primary_revenue, baseline_date, baseline_revenue
FROM p LEFT JOIN b USING (position)
