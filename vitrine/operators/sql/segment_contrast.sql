-- New against returning users per metric over 2026-10-25..2026-10-31, and the returning share.
WITH r AS (SELECT *, lower(user_type) AS t FROM {{new_vs_returning}} n
           WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'),
a AS (
  SELECT
    COALESCE(SUM(COALESCE(users, 0)) FILTER (WHERE t = 'new'), 0)::DOUBLE AS n_users,
    COALESCE(SUM(COALESCE(users, 0)) FILTER (WHERE t = 'returning'), 0)::DOUBLE AS r_users,
    COALESCE(SUM(COALESCE(sessions, 0)) FILTER (WHERE t = 'new'), 0)::DOUBLE AS n_sessions,
    COALESCE(SUM(COALESCE(sessions, 0)) FILTER (WHERE t = 'returning'), 0)::DOUBLE AS r_sessions,
    COALESCE(SUM(COALESCE(purchases, 0)) FILTER (WHERE t = 'new'), 0)::DOUBLE AS n_purchases,
    COALESCE(SUM(COALESCE(purchases, 0)) FILTER (WHERE t = 'returning'), 0)::DOUBLE AS r_purchases,
    COALESCE(SUM(COALESCE(revenue, 0)) FILTER (WHERE t = 'new'), 0)::DOUBLE AS n_revenue,
    COALESCE(SUM(COALESCE(revenue, 0)) FILTER (WHERE t = 'returning'), 0)::DOUBLE AS r_revenue,
    COALESCE(AVG(COALESCE(cvr_user_pct, 0)) FILTER (WHERE t = 'new'), 0) AS n_cvr,
    COALESCE(AVG(COALESCE(cvr_user_pct, 0)) FILTER (WHERE t = 'returning'), 0) AS r_cvr,
    COALESCE(AVG(COALESCE(aov, 0)) FILTER (WHERE t = 'new'), 0) AS n_aov,
    COALESCE(AVG(COALESCE(aov, 0)) FILTER (WHERE t = 'returning'), 0) AS r_aov,
    COALESCE(AVG(COALESCE(sessions_per_user, 0)) FILTER (WHERE t = 'new'), 0) AS n_spu,
    COALESCE(AVG(COALESCE(sessions_per_user, 0)) FILTER (WHERE t = 'returning'), 0) AS r_spu
  FROM r
), l AS (
  SELECT 'users' AS metric, n_users AS new_value, r_users AS returning_value FROM a
  UNION ALL SELECT 'sessions', n_sessions, r_sessions FROM a
  UNION ALL SELECT 'purchases', n_purchases, r_purchases FROM a
  UNION ALL SELECT 'revenue', n_revenue, r_revenue FROM a
  UNION ALL SELECT 'cvr_user_pct', n_cvr, r_cvr FROM a
  UNION ALL SELECT 'aov', n_aov, r_aov FROM a
  UNION ALL SELECT 'sessions_per_user', n_spu, r_spu FROM a
), k AS (
  SELECT *, COALESCE(new_value / NULLIF(returning_value, 0), 0) AS ratio FROM l
  WHERE NOT (new_value = 0 AND returning_value = 0)
)
SELECT metric, new_value, returning_value, ratio,
       CASE WHEN ratio >= 2 THEN 'new_high' WHEN ratio > 0 AND ratio <= 0.5 THEN 'returning_high' END AS flag
FROM k
UNION ALL
SELECT 'returning_share', NULL, s, NULL, CASE WHEN s < 20 THEN 'low' WHEN s > 60 THEN 'high' ELSE 'balanced' END
FROM (SELECT COALESCE(r_users * 100.0 / NULLIF(n_users + r_users, 0), 0) AS s FROM a)
