-- The trailing 90-day daily KPI extract, every value as plain decimal text.
WITH a AS (
  SELECT event_date, SUM(sessions) AS sessions, SUM(users) AS users, SUM(pdp_views) AS pdp_views,
         SUM(add_to_carts) AS add_to_carts, SUM(checkouts) AS checkouts, SUM(purchases) AS purchases,
         SUM(revenue) AS rev, SUM(units_sold) AS units_sold
  FROM {{daily_kpi}} k WHERE event_date >= DATE '2026-08-03' GROUP BY event_date
), v AS (
  SELECT event_date, sessions, users, pdp_views, add_to_carts, checkouts, purchases,
         round(CAST(rev AS DECIMAL(38, 10)), 2)::DOUBLE AS revenue, units_sold,
         round(CAST(purchases * 100.0 / NULLIF(users, 0) AS DECIMAL(38, 10)), 3)::DOUBLE AS cvr_user_pct,
         round(CAST(rev / NULLIF(purchases, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS aov,
         round(CAST((checkouts - purchases) * 100.0 / NULLIF(checkouts, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS cart_abandonment_pct
  FROM a
)
SELECT strftime(event_date, '%Y-%m-%d') AS event_date, CAST(sessions AS VARCHAR) AS sessions,
       CAST(users AS VARCHAR) AS users, CAST(pdp_views AS VARCHAR) AS pdp_views,
       CAST(add_to_carts AS VARCHAR) AS add_to_carts, CAST(checkouts AS VARCHAR) AS checkouts,
       CAST(purchases AS VARCHAR) AS purchases,
       regexp_replace(regexp_replace(CAST(CAST(revenue AS DECIMAL(38, 10)) AS VARCHAR), '0+$', ''), '\.$', '') AS revenue,
       CAST(units_sold AS VARCHAR) AS units_sold,
       regexp_replace(regexp_replace(CAST(CAST(cvr_user_pct AS DECIMAL(38, 10)) AS VARCHAR), '0+$', ''), '\.$', '') AS cvr_user_pct,
       regexp_replace(regexp_replace(CAST(CAST(aov AS DECIMAL(38, 10)) AS VARCHAR), '0+$', ''), '\.$', '') AS aov,
       regexp_replace(regexp_replace(CAST(CAST(cart_abandonment_pct AS DECIMAL(38, 10)) AS VARCHAR), '0+$', ''), '\.$', '') AS cart_abandonment_pct
FROM v
