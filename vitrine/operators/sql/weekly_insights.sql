-- One row: the last seven days against the seven before and the campaigns behind it.
WITH c AS (SELECT * FROM search_ads WHERE grain = 'campaign'),
l AS (SELECT MAX(event_date) AS latest_date FROM c),
per AS (
  SELECT campaign_name,
         COALESCE(SUM(cost_krw) FILTER (WHERE event_date BETWEEN latest_date - 6 AND latest_date), 0) AS rc,
         COALESCE(SUM(cost_krw) FILTER (WHERE event_date BETWEEN latest_date - 13 AND latest_date - 7), 0) AS pc,
         COALESCE(SUM(conversion_value) FILTER (WHERE event_date BETWEEN latest_date - 6 AND latest_date), 0) AS rr,
         COALESCE(SUM(conversion_value) FILTER (WHERE event_date BETWEEN latest_date - 13 AND latest_date - 7), 0) AS pr,
         COALESCE(SUM(conversions) FILTER (WHERE event_date BETWEEN latest_date - 6 AND latest_date), 0) AS rv,
         COALESCE(SUM(conversions) FILTER (WHERE event_date BETWEEN latest_date - 13 AND latest_date - 7), 0) AS pv
  FROM c, l GROUP BY campaign_name
), spent AS (SELECT * FROM per WHERE rc > 0 OR pc > 0),
tot AS (
  SELECT SUM(rc)::DOUBLE AS recent_cost, SUM(pc)::DOUBLE AS previous_cost,
         SUM(rr)::DOUBLE AS recent_revenue, SUM(pr)::DOUBLE AS previous_revenue,
         CAST(SUM(rv) AS BIGINT) AS recent_conversions, CAST(SUM(pv) AS BIGINT) AS previous_conversions
  FROM per
), picks AS (
  SELECT
    (SELECT campaign_name FROM spent ORDER BY rr - pr DESC, campaign_name LIMIT 1) AS best_revenue_campaign,
    (SELECT campaign_name FROM spent ORDER BY rr - pr ASC, campaign_name LIMIT 1) AS worst_revenue_campaign,
    (SELECT campaign_name FROM spent ORDER BY rc - pc DESC, campaign_name LIMIT 1) AS cost_rise_campaign,
    (SELECT campaign_name FROM spent ORDER BY rc - pc ASC, campaign_name LIMIT 1) AS cost_drop_campaign,
    (SELECT campaign_name FROM spent WHERE rc > 0 ORDER BY rr / rc DESC, campaign_name LIMIT 1) AS best_roas_campaign
), v AS (
  SELECT *, (recent_revenue - previous_revenue) * 100.0 / NULLIF(previous_revenue, 0) AS revenue_change_pct,
         (recent_cost - previous_cost) * 100.0 / NULLIF(previous_cost, 0) AS cost_change_pct
  FROM tot
), w AS (
  SELECT *, CASE WHEN revenue_change_pct <= -15 THEN 'DECLINE' WHEN revenue_change_pct >= 15 THEN 'GROWTH'
                 ELSE 'STABLE' END AS verdict
  FROM v
)
SELECT l.latest_date, recent_cost, previous_cost, recent_revenue, previous_revenue, recent_conversions,
       previous_conversions, recent_revenue / NULLIF(recent_cost, 0) AS recent_roas,
       previous_revenue / NULLIF(previous_cost, 0) AS previous_roas, cost_change_pct, revenue_change_pct,
       best_revenue_campaign, worst_revenue_campaign, cost_rise_campaign, cost_drop_campaign,
       best_roas_campaign, verdict,
       CASE WHEN verdict = 'DECLINE' AND cost_change_pct >= 0 THEN 'FIX_EFFICIENCY'
            WHEN verdict = 'DECLINE' AND cost_change_pct < 0 THEN 'RESTORE_BUDGET'
            WHEN verdict = 'GROWTH' THEN 'SCALE' ELSE 'HOLD' END AS action
FROM w, picks, l
