-- The daily KPI mart rolled up to source and medium over 2026-10-02..2026-10-31.
WITH a AS (
  SELECT source, medium, SUM(users) AS users, SUM(sessions) AS sessions, SUM(pdp_views) AS pdp_views,
         SUM(add_to_carts) AS add_to_carts, SUM(checkouts) AS checkouts, SUM(purchases) AS purchases,
         SUM(units_sold) AS units_sold, SUM(revenue) AS revenue
  FROM {{daily_kpi}} k
  WHERE event_date BETWEEN DATE '2026-10-02' AND DATE '2026-10-31'
  GROUP BY source, medium
)
SELECT source, medium, CAST(users AS BIGINT) AS users, CAST(sessions AS BIGINT) AS sessions,
       CAST(pdp_views AS BIGINT) AS pdp_views, CAST(add_to_carts AS BIGINT) AS add_to_carts,
       CAST(checkouts AS BIGINT) AS checkouts, CAST(purchases AS BIGINT) AS purchases,
       CAST(units_sold AS BIGINT) AS units_sold, revenue,
       purchases * 100.0 / NULLIF(users, 0) AS cvr_user_pct,
       revenue / NULLIF(purchases, 0) AS aov,
       100.0 - 100.0 * purchases / NULLIF(add_to_carts, 0) AS cart_abandonment_pct
FROM a
