-- KPIs by Seoul weekday (1 = Sunday) and hour over all finalised events.
WITH ev AS (
  SELECT
    make_timestamp(event_timestamp + 32400000000) AS local_ts,
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    event_name,
    ecommerce.purchase_revenue_in_usd AS rev
  FROM web_events
  WHERE NOT is_intraday
),
agg AS (
  SELECT CAST(dayofweek(local_ts) + 1 AS BIGINT) AS day_of_week_num,
         dayname(local_ts) AS day_of_week,
         CAST(hour(local_ts) AS BIGINT) AS hour_of_day,
         COUNT(DISTINCT user_pseudo_id) AS users,
         COUNT(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL
                             THEN user_pseudo_id || '|' || CAST(sid AS VARCHAR) END) AS sessions,
         COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
         COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         COALESCE(SUM(rev) FILTER (WHERE event_name = 'purchase'), 0) AS rev
  FROM ev
  GROUP BY ALL
)
SELECT day_of_week_num, day_of_week, hour_of_day, users, sessions, add_to_carts, purchases,
       round(CAST(rev AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue,
       round(CAST(purchases * 100.0 / NULLIF(sessions, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS cvr_session_pct
FROM agg
