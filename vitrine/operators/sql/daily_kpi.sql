-- Store KPIs per Seoul date, first-touch channel, device and country.
WITH ev AS (
  SELECT
    CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS event_date,
    COALESCE(traffic_source.source, '(direct)') AS source,
    COALESCE(traffic_source.medium, '(none)') AS medium,
    COALESCE(traffic_source.name, '(not set)') AS campaign,
    COALESCE(device.category, 'unknown') AS device,
    COALESCE(geo.country, 'unknown') AS country,
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    event_name,
    ecommerce.purchase_revenue_in_usd AS rev,
    ecommerce.total_item_quantity AS units
  FROM web_events
  WHERE NOT is_intraday
),
agg AS (
  SELECT event_date, source, medium, campaign, device, country,
         COUNT(DISTINCT user_pseudo_id) AS users,
         COUNT(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL
                             THEN user_pseudo_id || '|' || CAST(sid AS VARCHAR) END) AS sessions,
         COUNT(*) FILTER (WHERE event_name = 'view_item') AS pdp_views,
         COUNT(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_carts,
         COUNT(*) FILTER (WHERE event_name = 'begin_checkout') AS checkouts,
         COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         COALESCE(SUM(rev) FILTER (WHERE event_name = 'purchase'), 0) AS rev,
         COALESCE(SUM(units) FILTER (WHERE event_name = 'purchase'), 0) AS units_sold
  FROM ev
  GROUP BY ALL
)
SELECT event_date, source, medium, campaign, device, country, users, sessions, pdp_views,
       add_to_carts, checkouts, purchases,
       round(CAST(rev AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue,
       CAST(units_sold AS BIGINT) AS units_sold,
       round(CAST(purchases * 100.0 / NULLIF(users, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS cvr_user_pct,
       round(CAST(rev / NULLIF(purchases, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS aov,
       round(CAST((1 - purchases * 1.0 / NULLIF(add_to_carts, 0)) * 100 AS DECIMAL(38, 10)), 2)::DOUBLE
         AS cart_abandonment_pct
FROM agg
