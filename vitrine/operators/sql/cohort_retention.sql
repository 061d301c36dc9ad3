-- Weekly acquisition cohorts with retention, repurchase and revenue by week.
WITH ev AS (
  SELECT user_pseudo_id, event_name, ecommerce.purchase_revenue_in_usd AS rev,
         date_trunc('week', CAST(make_timestamp(event_timestamp + 32400000000) AS DATE))::DATE AS wk
  FROM web_events
  WHERE NOT is_intraday AND event_name IN ('session_start', 'purchase') AND user_pseudo_id IS NOT NULL
), cohort AS (
  SELECT user_pseudo_id, MIN(wk) AS cohort_week FROM ev GROUP BY user_pseudo_id
), sizes AS (
  SELECT cohort_week, COUNT(*) AS cohort_size FROM cohort GROUP BY cohort_week
), cells AS (
  SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, e.wk) / 7 AS BIGINT) AS week_number,
         COUNT(DISTINCT CASE WHEN e.event_name = 'session_start' THEN e.user_pseudo_id END) AS retained_users,
         COUNT(DISTINCT CASE WHEN e.event_name = 'purchase' THEN e.user_pseudo_id END) AS repurchase_users,
         COALESCE(SUM(CASE WHEN e.event_name = 'purchase' THEN e.rev END), 0) AS rev
  FROM ev e JOIN cohort c USING (user_pseudo_id)
  GROUP BY 1, 2
)
SELECT cells.cohort_week, cohort_size, week_number, retained_users,
       round(CAST(retained_users * 100.0 / cohort_size AS DECIMAL(38, 10)), 2)::DOUBLE AS retention_rate_pct,
       repurchase_users,
       round(CAST(repurchase_users * 100.0 / cohort_size AS DECIMAL(38, 10)), 2)::DOUBLE AS repurchase_rate_pct,
       round(CAST(rev AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue
FROM cells JOIN sizes USING (cohort_week)
