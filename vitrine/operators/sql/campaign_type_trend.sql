-- Daily metrics per campaign type with week-over-week changes and a grade.
WITH d AS (
  SELECT event_date, campaign_type, COUNT(DISTINCT campaign_id) AS campaigns,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost_krw) AS cost_krw, CAST(SUM(conversions) AS BIGINT) AS purchases,
         SUM(conversion_value) AS revenue
  FROM search_ads WHERE grain = 'campaign' GROUP BY event_date, campaign_type
), r AS (SELECT *, revenue / NULLIF(cost_krw, 0) AS roas_u FROM d),
l AS (
  SELECT *, lag(cost_krw, 7) OVER w AS c7, lag(revenue, 7) OVER w AS r7, lag(clicks, 7) OVER w AS k7,
         lag(roas_u, 7) OVER w AS o7
  FROM r WINDOW w AS (PARTITION BY campaign_type ORDER BY event_date)
)
SELECT event_date, campaign_type, campaigns, impressions, clicks, cost_krw, purchases, revenue,
       round(CAST(clicks * 100.0 / NULLIF(impressions, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS ctr_pct,
       round(CAST(cost_krw / NULLIF(clicks, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cpc_krw,
       round(CAST(roas_u AS DECIMAL(38, 10)), 2)::DOUBLE AS roas,
       round(CAST((cost_krw - c7) * 100.0 / NULLIF(c7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS cost_wow_pct,
       round(CAST((revenue - r7) * 100.0 / NULLIF(r7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS rev_wow_pct,
       round(CAST((clicks - k7) * 100.0 / NULLIF(k7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS clk_wow_pct,
       round(CAST((roas_u - o7) * 100.0 / NULLIF(o7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS roas_wow_pct,
       CASE WHEN roas_u >= 5 THEN 'HIGH_ROAS' WHEN roas_u >= 2 THEN 'STABLE'
            WHEN roas_u >= 1 THEN 'BREAKEVEN' ELSE 'LOSS' END AS grade
FROM l
