-- Daily store KPIs for new and returning users by first-touch date.
WITH ev AS (
  SELECT
    CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS event_date,
    CASE WHEN CAST(make_timestamp(COALESCE(user_first_touch_timestamp, event_timestamp) + 32400000000) AS DATE)
              = CAST(make_timestamp(event_timestamp + 32400000000) AS DATE)
         THEN 'new' ELSE 'returning' END AS user_type,
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    event_name,
    ecommerce.purchase_revenue_in_usd AS rev
  FROM web_events
  WHERE NOT is_intraday
),
agg AS (
  SELECT event_date, user_type,
         COUNT(DISTINCT user_pseudo_id) AS users,
         COUNT(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL
                             THEN user_pseudo_id || '|' || CAST(sid AS VARCHAR) END) AS sessions,
         COUNT(*) FILTER (WHERE event_name = 'view_item') AS pdp_views,
         COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
         COUNT(*) FILTER (WHERE event_name = 'begin_checkout') AS checkouts,
         COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         COALESCE(SUM(rev) FILTER (WHERE event_name = 'purchase'), 0) AS rev
  FROM ev
  GROUP BY ALL
)
SELECT event_date, user_type, users, sessions, pdp_views, add_to_carts, checkouts, purchases,
       round(CAST(rev AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue,
       round(CAST(purchases * 100.0 / NULLIF(users, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS cvr_user_pct,
       round(CAST(rev / NULLIF(purchases, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS aov,
       round(CAST(sessions * 1.0 / NULLIF(users, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS sessions_per_user
FROM agg
