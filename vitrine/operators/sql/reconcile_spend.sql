-- Spend and clicks per day and ad in the spend table against the insight table.
WITH s AS (
  SELECT event_date, ad_id, COALESCE(max(spend_krw), 0)::DOUBLE AS spend_krw, COALESCE(max(clicks), 0) AS clicks
  FROM ad_spend WHERE platform = 'meta' GROUP BY event_date, ad_id
), i AS (
  SELECT event_date, ad_id, COALESCE(SUM(spend_krw), 0)::DOUBLE AS insights_spend_krw,
         CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS insights_clicks
  FROM ad_insights GROUP BY event_date, ad_id
)
SELECT COALESCE(s.event_date, i.event_date) AS event_date, COALESCE(s.ad_id, i.ad_id) AS ad_id,
       CASE WHEN i.ad_id IS NULL THEN 'spend_only' WHEN s.ad_id IS NULL THEN 'insights_only' ELSE 'both' END AS presence,
       spend_krw, insights_spend_krw, COALESCE(spend_krw, 0) - COALESCE(insights_spend_krw, 0) AS difference_krw,
       clicks, insights_clicks
FROM s FULL OUTER JOIN i ON s.event_date = i.event_date AND s.ad_id = i.ad_id
