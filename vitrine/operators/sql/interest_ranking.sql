-- Interest values ranked per type by users, with user share.
WITH a AS (
  SELECT interest_type, interest_value, CAST(SUM(users) AS BIGINT) AS users, CAST(SUM(sessions) AS BIGINT) AS sessions,
         CAST(SUM(purchases) AS BIGINT) AS purchases, SUM(revenue) AS revenue,
         AVG(cvr_user_pct) AS cvr_user_pct, AVG(aov) AS aov
  FROM {{interest_affinity}} i WHERE event_date BETWEEN DATE '2026-10-02' AND DATE '2026-10-31'
  GROUP BY 1, 2
), k AS (
  SELECT *, COUNT(*) FILTER (WHERE interest_value <> 'unknown') OVER (PARTITION BY interest_type) AS known FROM a
), kept AS (SELECT * FROM k WHERE interest_value <> 'unknown' OR known = 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY interest_type ORDER BY users DESC, interest_value) AS rank,
         COALESCE(users * 100.0 / NULLIF(SUM(users) OVER (PARTITION BY interest_type), 0), 0) AS user_share_pct
  FROM kept
)
SELECT interest_type, interest_value, rank, users, sessions, purchases, revenue, cvr_user_pct, aov, user_share_pct
FROM r WHERE rank <= 20
