-- Last week's metrics per channel against the week before, one row per channel and metric.
WITH periods AS (
  SELECT * FROM (VALUES ('now', DATE '2026-10-25', DATE '2026-10-31'), ('before', DATE '2026-10-18', DATE '2026-10-24')) p(period, first, last)
), channels AS (
  SELECT DISTINCT utm_source FROM {{channel_spend}} c JOIN periods ON event_date BETWEEN first AND last
), sums AS (
  SELECT ch.utm_source, p.period,
         COALESCE(SUM(c.spend_krw), 0)::DOUBLE AS spend_krw,
         COALESCE(SUM(c.ga_revenue), 0)::DOUBLE AS ga_revenue,
         COALESCE(SUM(c.clicks), 0)::DOUBLE AS clicks,
         COALESCE(SUM(c.impressions), 0)::DOUBLE AS impressions,
         COALESCE(SUM(c.acquired_users), 0)::DOUBLE AS acquired_users,
         COALESCE(SUM(c.purchases), 0)::DOUBLE AS purchases,
         COALESCE(SUM(c.platform_revenue), 0)::DOUBLE AS platform_revenue,
         COALESCE(SUM(c.sessions), 0)::DOUBLE AS sessions,
         COALESCE(SUM(c.users), 0)::DOUBLE AS users,
         COALESCE(SUM(c.add_to_carts), 0)::DOUBLE AS add_to_carts
  FROM channels ch CROSS JOIN periods p
  LEFT JOIN {{channel_spend}} c ON c.utm_source IS NOT DISTINCT FROM ch.utm_source AND c.event_date BETWEEN p.first AND p.last
  GROUP BY ch.utm_source, p.period
), metrics AS (
  SELECT utm_source, period, unnest([
    {'metric': 'spend_krw', 'value': COALESCE(spend_krw, 0)::DOUBLE},
    {'metric': 'ga_revenue', 'value': COALESCE(ga_revenue, 0)::DOUBLE},
    {'metric': 'cpc', 'value': COALESCE(spend_krw / NULLIF(clicks, 0), 0)::DOUBLE},
    {'metric': 'cpm', 'value': COALESCE(spend_krw * 1000 / NULLIF(impressions, 0), 0)::DOUBLE},
    {'metric': 'cac_krw', 'value': COALESCE(spend_krw / NULLIF(acquired_users, 0), 0)::DOUBLE},
    {'metric': 'cpa_krw', 'value': COALESCE(spend_krw / NULLIF(purchases, 0), 0)::DOUBLE},
    {'metric': 'roas', 'value': COALESCE(ga_revenue / NULLIF(spend_krw, 0), 0)::DOUBLE},
    {'metric': 'platform_roas', 'value': COALESCE(platform_revenue / NULLIF(spend_krw, 0), 0)::DOUBLE},
    {'metric': 'aov', 'value': COALESCE(ga_revenue / NULLIF(purchases, 0), 0)::DOUBLE},
    {'metric': 'ctr_pct', 'value': COALESCE(clicks * 100 / NULLIF(impressions, 0), 0)::DOUBLE},
    {'metric': 'click_to_purchase_pct', 'value': COALESCE(purchases * 100 / NULLIF(clicks, 0), 0)::DOUBLE},
    {'metric': 'session_cvr_pct', 'value': COALESCE(purchases * 100 / NULLIF(sessions, 0), 0)::DOUBLE},
    {'metric': 'user_cvr_pct', 'value': COALESCE(purchases * 100 / NULLIF(users, 0), 0)::DOUBLE},
    {'metric': 'atc_rate_pct', 'value': COALESCE(add_to_carts * 100 / NULLIF(sessions, 0), 0)::DOUBLE},
    {'metric': 'cart_abandonment_pct', 'value': COALESCE((add_to_carts - purchases) * 100 / NULLIF(add_to_carts, 0), 0)::DOUBLE}
  ], recursive := true) FROM sums
), pairs AS (
  SELECT n.utm_source, n.metric, n.value AS current_value, b.value AS previous_value,
         CASE WHEN n.metric LIKE '%\_pct' ESCAPE '\' THEN n.value - b.value
              ELSE (n.value - b.value) * 100 / NULLIF(b.value, 0) END AS change
  FROM metrics n JOIN metrics b ON n.utm_source IS NOT DISTINCT FROM b.utm_source AND n.metric = b.metric
  WHERE n.period = 'now' AND b.period = 'before'
), told AS (
  SELECT *, CASE WHEN previous_value = 0 AND current_value > 0 THEN 'new'
                 WHEN (previous_value = 0 AND current_value = 0) OR abs(change) < 0.5 THEN 'flat'
                 WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
  FROM pairs
)
SELECT *, CASE WHEN direction IN ('up', 'down')
               THEN (direction = 'up') <> (metric IN ('cpc', 'cpm', 'cac_krw', 'cpa_krw', 'cart_abandonment_pct')) END AS better
FROM told
