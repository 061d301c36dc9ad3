-- Thirty-day KPIs for affinity, in-market and life-event audiences, stacked.
WITH ev AS (
  SELECT
    try_strptime(event_date, '%Y%m%d')::DATE AS event_date,
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    event_name,
    ecommerce.purchase_revenue AS rev,
    COALESCE(list_filter(user_properties, lambda p: p.key = 'affinity_category')[1].value.string_value, 'unknown') AS affinity,
    COALESCE(list_filter(user_properties, lambda p: p.key = 'in_market_segment')[1].value.string_value, 'unknown') AS in_market,
    COALESCE(list_filter(user_properties, lambda p: p.key = 'life_event')[1].value.string_value, 'unknown') AS life_event
  FROM web_events
  WHERE NOT is_intraday
    AND shard_date BETWEEN DATE '2026-10-02' AND DATE '2026-10-31'
),
stacked AS (
  SELECT event_date, 'affinity' AS interest_type, affinity AS interest_value, user_pseudo_id, sid, event_name, rev FROM ev
  UNION ALL
  SELECT event_date, 'in_market', in_market, user_pseudo_id, sid, event_name, rev FROM ev
  UNION ALL
  SELECT event_date, 'life_event', life_event, user_pseudo_id, sid, event_name, rev FROM ev
),
agg AS (
  SELECT event_date, interest_type, interest_value,
         COUNT(DISTINCT user_pseudo_id) AS users,
         COUNT(DISTINCT sid) AS sessions,
         COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         round(CAST(COALESCE(SUM(rev) FILTER (WHERE event_name = 'purchase'), 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue
  FROM stacked
  GROUP BY ALL
)
SELECT event_date, interest_type, interest_value, users, sessions, purchases, revenue,
       round(CAST(purchases * 100.0 / NULLIF(users, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS cvr_user_pct,
       round(CAST(revenue / NULLIF(purchases, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS aov
FROM agg
