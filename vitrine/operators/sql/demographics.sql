-- Thirty-day KPIs by age bracket, gender, country, region and device.
WITH ev AS (
  SELECT
    try_strptime(event_date, '%Y%m%d')::DATE AS event_date,
    COALESCE(list_filter(user_properties, lambda p: p.key = 'age_bracket')[1].value.string_value, 'unknown') AS age_bracket,
    COALESCE(list_filter(user_properties, lambda p: p.key = 'gender')[1].value.string_value, 'unknown') AS gender,
    COALESCE(geo.country, 'unknown') AS country,
    COALESCE(geo.region, 'unknown') AS region,
    COALESCE(device.category, 'unknown') AS device_category,
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    event_name,
    ecommerce.purchase_revenue AS rev
  FROM web_events
  WHERE NOT is_intraday
    AND shard_date BETWEEN DATE '2026-10-02' AND DATE '2026-10-31'
),
agg AS (
  SELECT event_date, age_bracket, gender, country, region, device_category,
         COUNT(DISTINCT user_pseudo_id) AS users,
         COUNT(DISTINCT sid) AS sessions,
         COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
         COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         COALESCE(SUM(rev) FILTER (WHERE event_name = 'purchase'), 0) AS rev
  FROM ev
  GROUP BY ALL
)
SELECT event_date, age_bracket, gender, country, region, device_category, users, sessions,
       add_to_carts, purchases,
       round(CAST(rev AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue,
       round(CAST(purchases * 100.0 / NULLIF(users, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS cvr_user_pct,
       round(CAST(rev / NULLIF(purchases, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS aov
FROM agg
