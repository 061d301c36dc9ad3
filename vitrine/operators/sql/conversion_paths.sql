-- Channels of the visits in the 30 days before each purchase, equal neighbours merged.
WITH e AS (
  SELECT row_number() OVER () AS id, event_name, user_pseudo_id AS u, event_timestamp AS t, ecommerce.purchase_revenue_in_usd AS revenue,
         COALESCE(NULLIF(lower(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value), ''), '(direct)') AS channel
  FROM web_events WHERE NOT is_intraday AND event_name IN ('purchase', 'session_start')
), seen AS (
  SELECT p.id, list(v.channel ORDER BY v.t, v.channel) AS channels
  FROM e p JOIN e v ON v.u = p.u AND v.t BETWEEN p.t - 30 * 86400000000 AND p.t AND v.event_name = 'session_start'
  WHERE p.event_name = 'purchase' GROUP BY p.id
), merged AS (
  SELECT id, list_filter(channels, lambda c, i: i = 1 OR c <> channels[i - 1]) AS steps FROM seen
)
SELECT COALESCE(array_to_string(steps, ' > '), '(none)') AS path, COALESCE(len(steps), 0)::BIGINT AS steps, COUNT(*) AS purchases,
       COUNT(DISTINCT u) AS buyers, SUM(revenue) AS revenue
FROM e LEFT JOIN merged USING (id) WHERE event_name = 'purchase' AND revenue IS NOT NULL
GROUP BY ALL
