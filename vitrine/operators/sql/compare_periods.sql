-- Latest seven days of the KPI mart against the seven before, per metric.
WITH k AS (SELECT * FROM {{daily_kpi}} d),
l AS (SELECT MAX(event_date) AS L FROM k),
s AS (
  SELECT
    COALESCE(SUM(COALESCE(sessions, 0)) FILTER (WHERE event_date BETWEEN L - 6 AND L), 0)::DOUBLE AS c_sessions,
    COALESCE(SUM(COALESCE(sessions, 0)) FILTER (WHERE event_date BETWEEN L - 13 AND L - 7), 0)::DOUBLE AS p_sessions,
    COALESCE(SUM(COALESCE(users, 0)) FILTER (WHERE event_date BETWEEN L - 6 AND L), 0)::DOUBLE AS c_users,
    COALESCE(SUM(COALESCE(users, 0)) FILTER (WHERE event_date BETWEEN L - 13 AND L - 7), 0)::DOUBLE AS p_users,
    COALESCE(SUM(COALESCE(purchases, 0)) FILTER (WHERE event_date BETWEEN L - 6 AND L), 0)::DOUBLE AS c_purchases,
    COALESCE(SUM(COALESCE(purchases, 0)) FILTER (WHERE event_date BETWEEN L - 13 AND L - 7), 0)::DOUBLE AS p_purchases,
    COALESCE(SUM(COALESCE(revenue, 0)) FILTER (WHERE event_date BETWEEN L - 6 AND L), 0)::DOUBLE AS c_revenue,
    COALESCE(SUM(COALESCE(revenue, 0)) FILTER (WHERE event_date BETWEEN L - 13 AND L - 7), 0)::DOUBLE AS p_revenue,
    COALESCE(SUM(COALESCE(add_to_carts, 0)) FILTER (WHERE event_date BETWEEN L - 6 AND L), 0)::DOUBLE AS c_atc,
    COALESCE(SUM(COALESCE(add_to_carts, 0)) FILTER (WHERE event_date BETWEEN L - 13 AND L - 7), 0)::DOUBLE AS p_atc
  FROM k, l
), m AS (
  SELECT 'sessions' AS metric, c_sessions AS cv, p_sessions AS pv FROM s
  UNION ALL SELECT 'users', c_users, p_users FROM s
  UNION ALL SELECT 'purchases', c_purchases, p_purchases FROM s
  UNION ALL SELECT 'revenue', c_revenue, p_revenue FROM s
  UNION ALL SELECT 'aov', COALESCE(c_revenue / NULLIF(c_purchases, 0), 0), COALESCE(p_revenue / NULLIF(p_purchases, 0), 0) FROM s
  UNION ALL SELECT 'cvr_user_pct', COALESCE(c_purchases * 100 / NULLIF(c_users, 0), 0), COALESCE(p_purchases * 100 / NULLIF(p_users, 0), 0) FROM s
  UNION ALL SELECT 'cart_abandonment_pct',
    CASE WHEN c_atc > 0 THEN (1 - c_purchases / c_atc) * 100 ELSE 0 END,
    CASE WHEN p_atc > 0 THEN (1 - p_purchases / p_atc) * 100 ELSE 0 END FROM s
), c AS (
  SELECT metric, cv AS current_value, pv AS previous_value,
         CASE WHEN metric IN ('cvr_user_pct', 'cart_abandonment_pct') THEN cv - pv
              WHEN pv <> 0 THEN (cv - pv) / abs(pv) * 100 WHEN cv = 0 THEN 0.0 END AS change
  FROM m
), d AS (
  SELECT *, CASE WHEN previous_value = 0 AND current_value > 0 THEN 'new'
                 WHEN abs(change) < 0.5 THEN 'flat' WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
  FROM c
)
SELECT metric, current_value, previous_value, change, direction,
       COALESCE(abs(change) >= 5, direction = 'new') AS notable,
       CASE WHEN direction IN ('flat', 'new') THEN NULL
            WHEN metric = 'cart_abandonment_pct' THEN direction = 'down' ELSE direction = 'up' END AS better
FROM d
