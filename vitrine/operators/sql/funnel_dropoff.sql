-- Daily ordered session funnel, payment-method split and login sub-funnel.
WITH ev AS (
  SELECT CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS d, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_name, event_timestamp AS ts
  FROM web_events
  WHERE NOT is_intraday AND event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase',
                                          'naverpay_start', 'login_prompt_view', 'login_method_select')
), s AS (
  SELECT d, user_pseudo_id, sid,
         MIN(ts) FILTER (WHERE event_name = 'view_item') AS t1,
         MIN(ts) FILTER (WHERE event_name = 'add_to_cart') AS t2,
         MIN(ts) FILTER (WHERE event_name = 'begin_checkout') AS t3,
         MIN(ts) FILTER (WHERE event_name = 'purchase') AS t4,
         BOOL_OR(event_name = 'naverpay_start') AS np,
         MIN(ts) FILTER (WHERE event_name = 'login_prompt_view') AS lp,
         MAX(ts) FILTER (WHERE event_name = 'login_method_select') AS lm
  FROM ev GROUP BY d, user_pseudo_id, sid
), f AS (
  SELECT d, np,
         COALESCE(t1 IS NOT NULL, FALSE) AS s1,
         COALESCE(t1 IS NOT NULL AND t2 >= t1, FALSE) AS s2,
         COALESCE(t1 IS NOT NULL AND t2 >= t1 AND t3 >= t2, FALSE) AS s3,
         COALESCE(t1 IS NOT NULL AND t2 >= t1 AND t3 >= t2 AND t4 >= t3, FALSE) AS s4,
         COALESCE(lp IS NOT NULL, FALSE) AS l1,
         COALESCE(lp IS NOT NULL AND lm >= lp, FALSE) AS l2
  FROM s
), steps AS (
  SELECT d AS event_date, 'main_funnel' AS funnel_type, 'all' AS segment, 1 AS step_number, 'view_item' AS step_name, COUNT(*) FILTER (WHERE s1) AS sessions FROM f GROUP BY d
  UNION ALL SELECT d, 'main_funnel', 'all', 2, 'add_to_cart', COUNT(*) FILTER (WHERE s2) FROM f GROUP BY d
  UNION ALL SELECT d, 'main_funnel', 'all', 3, 'begin_checkout', COUNT(*) FILTER (WHERE s3) FROM f GROUP BY d
  UNION ALL SELECT d, 'main_funnel', 'all', 4, 'purchase', COUNT(*) FILTER (WHERE s4) FROM f GROUP BY d
  UNION ALL SELECT d, 'login_subfunnel', 'all', 1, 'login_prompt_view', COUNT(*) FILTER (WHERE l1) FROM f GROUP BY d
  UNION ALL SELECT d, 'login_subfunnel', 'all', 2, 'login_method_select', COUNT(*) FILTER (WHERE l2) FROM f GROUP BY d
  UNION ALL SELECT d, 'by_payment_method', CASE WHEN np THEN 'naverpay' ELSE 'general' END, 3, 'begin_checkout', COUNT(*) FROM f WHERE s3 GROUP BY 1, 3
  UNION ALL SELECT d, 'by_payment_method', CASE WHEN np THEN 'naverpay' ELSE 'general' END, 4, 'purchase', COUNT(*) FILTER (WHERE s4) FROM f WHERE s3 GROUP BY 1, 3
)
SELECT event_date, funnel_type, segment, CAST(step_number AS BIGINT) AS step_number, step_name,
       CAST(sessions AS BIGINT) AS sessions,
       round(CAST(sessions * 100.0 / NULLIF(first_value(sessions) OVER w, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS pct_of_step1,
       round(CAST((1 - sessions * 1.0 / NULLIF(lag(sessions) OVER w, 0)) * 100 AS DECIMAL(38, 10)), 2)::DOUBLE AS dropoff_from_prev_pct
FROM steps
WINDOW w AS (PARTITION BY event_date, funnel_type, segment ORDER BY step_number)
