-- First, last, linear and position-based credit of purchase revenue to the
-- user's session starts in the 30 days before each purchase.
WITH ev AS (
  SELECT *, row_number() OVER () AS rid FROM web_events WHERE NOT is_intraday
), p AS (
  SELECT rid AS pid, user_pseudo_id, event_timestamp AS pt, ecommerce.purchase_revenue_in_usd AS rev
  FROM ev
  WHERE event_name = 'purchase' AND ecommerce.purchase_revenue_in_usd IS NOT NULL
    AND user_pseudo_id IS NOT NULL
), t AS (
  SELECT user_pseudo_id, event_timestamp AS tt, rid AS tid,
         COALESCE(traffic_source.source, '(direct)') AS source,
         COALESCE(traffic_source.medium, '(none)') AS medium,
         COALESCE(traffic_source.name, '(not set)') AS campaign
  FROM ev WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL
), j AS (
  SELECT p.pid, p.pt, p.rev, t.source, t.medium, t.campaign,
         row_number() OVER (PARTITION BY p.pid ORDER BY t.tt, t.source, t.medium, t.campaign, t.tid) AS k,
         COUNT(*) OVER (PARTITION BY p.pid) AS n
  FROM p JOIN t ON p.user_pseudo_id = t.user_pseudo_id
               AND t.tt BETWEEN p.pt - 2592000000000 AND p.pt
), c AS (
  SELECT CAST(make_timestamp(pt + 32400000000) AS DATE) AS event_date, source, medium, campaign, pid,
         CASE WHEN k = 1 THEN rev ELSE 0 END AS f,
         CASE WHEN k = n THEN rev ELSE 0 END AS l,
         rev / n AS lin,
         CASE WHEN n = 1 THEN rev WHEN n = 2 THEN rev * 0.5
              WHEN k = 1 OR k = n THEN rev * 0.4 ELSE rev * 0.2 / (n - 2) END AS pos
  FROM j
)
SELECT event_date, source, medium, campaign, COUNT(DISTINCT pid) AS conversions_touched,
       round(CAST(SUM(f) AS DECIMAL(38, 10)), 2)::DOUBLE AS first_touch_revenue,
       round(CAST(SUM(l) AS DECIMAL(38, 10)), 2)::DOUBLE AS last_touch_revenue,
       round(CAST(SUM(lin) AS DECIMAL(38, 10)), 2)::DOUBLE AS linear_revenue,
       round(CAST(SUM(pos) AS DECIMAL(38, 10)), 2)::DOUBLE AS position_based_revenue
FROM c GROUP BY event_date, source, medium, campaign
