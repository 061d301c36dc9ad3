-- Per day, funnel and segment: overall conversion, worst step, moves against the previous day.
WITH f AS (SELECT * FROM {{funnel_dropoff}} d),
per AS (
  SELECT event_date, funnel_type, segment,
         arg_min(sessions, step_number) AS first_sessions,
         arg_max(sessions, step_number) AS last_sessions,
         max(dropoff_from_prev_pct) AS worst_dropoff_pct
  FROM f GROUP BY ALL
),
worst AS (
  SELECT event_date, funnel_type, segment, step_name AS worst_step FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, funnel_type, segment
                                 ORDER BY dropoff_from_prev_pct DESC, step_number) AS rn
    FROM f WHERE dropoff_from_prev_pct IS NOT NULL) WHERE rn = 1
),
t AS (
  SELECT p.*, w.worst_step,
         CASE WHEN first_sessions = 0 THEN 0.0 ELSE last_sessions / first_sessions * 100 END AS total_cvr_pct
  FROM per p LEFT JOIN worst w USING (event_date, funnel_type, segment)
),
lagged AS (
  SELECT *,
         lag(event_date) OVER w AS prev_date,
         lag(total_cvr_pct) OVER w AS prev_cvr,
         lag(first_sessions) OVER w AS prev_first
  FROM t WINDOW w AS (PARTITION BY funnel_type, segment ORDER BY event_date)
),
moves AS (
  SELECT l.event_date, l.funnel_type, l.segment, COUNT(*) AS n
  FROM lagged l
  JOIN f c ON c.event_date = l.event_date AND c.funnel_type = l.funnel_type AND c.segment = l.segment
  JOIN f p ON p.event_date = l.prev_date AND p.funnel_type = l.funnel_type AND p.segment = l.segment
          AND p.step_number = c.step_number
  WHERE abs(c.dropoff_from_prev_pct - p.dropoff_from_prev_pct) >= 5
  GROUP BY ALL
)
SELECT l.event_date, l.funnel_type, l.segment, total_cvr_pct, worst_step, worst_dropoff_pct,
       CASE WHEN worst_dropoff_pct IS NULL THEN NULL WHEN worst_dropoff_pct >= 80 THEN 'severe'
            WHEN worst_dropoff_pct >= 60 THEN 'warning' ELSE 'ok' END AS severity,
       prev_date,
       CASE WHEN prev_date IS NOT NULL AND prev_first <> 0 THEN total_cvr_pct - prev_cvr END AS cvr_move,
       abs(CASE WHEN prev_date IS NOT NULL AND prev_first <> 0 THEN total_cvr_pct - prev_cvr END) >= 0.3 AS cvr_flag,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS dropoff_moves
FROM lagged l LEFT JOIN moves m USING (event_date, funnel_type, segment)
