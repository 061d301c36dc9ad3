-- Final per-Seoul-day KPIs of the live stream: every event counted once, whatever its shard.
WITH e AS (
  SELECT DISTINCT event_date, event_timestamp, event_name, user_pseudo_id, user_first_touch_timestamp,
         event_params, user_properties, traffic_source, device, geo, ecommerce
  FROM web_events
),
t AS (
  SELECT CAST(make_timestamp(event_timestamp + CAST(9 * 3600 AS BIGINT) * 1000000) AS DATE) AS local_date,
         event_name, user_pseudo_id, ecommerce.purchase_revenue AS revenue,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM e
)
SELECT local_date, COUNT(*) AS events, COUNT(DISTINCT user_pseudo_id) AS users,
       COUNT(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS sessions,
       COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       COALESCE(SUM(revenue) FILTER (WHERE event_name = 'purchase'), 0.0) AS revenue
FROM t GROUP BY local_date
