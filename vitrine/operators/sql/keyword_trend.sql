-- Seven-row moving means and weekly changes per keyword and campaign;
-- windows over all history, output from 2026-10-02.
WITH d AS (
  SELECT event_date, keyword, campaign_name, campaign_type,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost_krw) AS cost_krw, CAST(SUM(conversions) AS BIGINT) AS purchases,
         SUM(conversion_value) AS revenue
  FROM search_ads WHERE keyword IS NOT NULL AND keyword <> ''
  GROUP BY ALL
), m AS (
  SELECT *,
    AVG(impressions) OVER r AS imp_ma, AVG(clicks) OVER r AS clk_ma, AVG(cost_krw) OVER r AS cost_ma,
    AVG(purchases) OVER r AS pur_ma, AVG(revenue) OVER r AS rev_ma,
    lag(impressions, 7) OVER w AS p_imp, lag(clicks, 7) OVER w AS p_clk,
    lag(cost_krw, 7) OVER w AS p_cost, lag(revenue, 7) OVER w AS p_rev
  FROM d
  WINDOW w AS (PARTITION BY keyword, campaign_name ORDER BY event_date, campaign_type),
         r AS (PARTITION BY keyword, campaign_name ORDER BY event_date, campaign_type
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), t AS (
  SELECT *, lag(rev_ma, 7) OVER (PARTITION BY keyword, campaign_name ORDER BY event_date, campaign_type) AS prev_rev
  FROM m
)
SELECT event_date, keyword, campaign_name, campaign_type, impressions, clicks, cost_krw, purchases, revenue,
       round(CAST(clicks * 100.0 / NULLIF(impressions, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS ctr_pct,
       round(CAST(cost_krw / NULLIF(clicks, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cpc_krw,
       round(CAST(revenue / NULLIF(cost_krw, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS roas,
       round(CAST(purchases * 100.0 / NULLIF(clicks, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS click_cvr_pct,
       round(CAST(imp_ma AS DECIMAL(38, 10)), 0)::DOUBLE AS imp_7d_avg,
       round(CAST(clk_ma AS DECIMAL(38, 10)), 1)::DOUBLE AS clk_7d_avg,
       round(CAST(cost_ma AS DECIMAL(38, 10)), 0)::DOUBLE AS cost_7d_avg,
       round(CAST(pur_ma AS DECIMAL(38, 10)), 1)::DOUBLE AS pur_7d_avg,
       round(CAST(rev_ma AS DECIMAL(38, 10)), 0)::DOUBLE AS rev_7d_avg,
       round(CAST((impressions - p_imp) * 100.0 / NULLIF(p_imp, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS imp_wow_pct,
       round(CAST((clicks - p_clk) * 100.0 / NULLIF(p_clk, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS clk_wow_pct,
       round(CAST((cost_krw - p_cost) * 100.0 / NULLIF(p_cost, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS cost_wow_pct,
       round(CAST((revenue - p_rev) * 100.0 / NULLIF(p_rev, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS rev_wow_pct,
       CASE WHEN (rev_ma - prev_rev) / NULLIF(prev_rev, 0) >= 0.15 THEN 'RISING'
            WHEN (rev_ma - prev_rev) / NULLIF(prev_rev, 0) <= -0.15 THEN 'FALLING'
            ELSE 'FLAT' END AS trend_direction
FROM t
WHERE event_date >= DATE '2026-10-02'
