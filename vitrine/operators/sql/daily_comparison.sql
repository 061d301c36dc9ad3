-- Account-wide daily totals with day, week and month changes, alert and action.
WITH d AS (
  SELECT event_date, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost_krw) AS cost_krw, CAST(SUM(conversions) AS BIGINT) AS purchases,
         SUM(conversion_value) AS revenue, COUNT(DISTINCT campaign_id) AS active_campaigns
  FROM search_ads WHERE grain = 'campaign' GROUP BY event_date
), r AS (
  SELECT *, revenue / NULLIF(cost_krw, 0) AS roas_u FROM d
), l AS (
  SELECT *,
    lag(impressions, 1) OVER w AS imp1, lag(clicks, 1) OVER w AS clk1, lag(cost_krw, 1) OVER w AS cost1,
    lag(purchases, 1) OVER w AS pur1, lag(revenue, 1) OVER w AS rev1, lag(roas_u, 1) OVER w AS roas1,
    lag(impressions, 7) OVER w AS imp7, lag(clicks, 7) OVER w AS clk7, lag(cost_krw, 7) OVER w AS cost7,
    lag(purchases, 7) OVER w AS pur7, lag(revenue, 7) OVER w AS rev7, lag(roas_u, 7) OVER w AS roas7,
    lag(impressions, 30) OVER w AS imp30, lag(clicks, 30) OVER w AS clk30, lag(cost_krw, 30) OVER w AS cost30,
    lag(purchases, 30) OVER w AS pur30, lag(revenue, 30) OVER w AS rev30, lag(roas_u, 30) OVER w AS roas30
  FROM r WINDOW w AS (ORDER BY event_date)
), c AS (
  SELECT *,
    round(CAST((impressions - imp1) * 100.0 / NULLIF(imp1, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS imp_dod_pct,
    round(CAST((clicks - clk1) * 100.0 / NULLIF(clk1, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS clk_dod_pct,
    round(CAST((cost_krw - cost1) * 100.0 / NULLIF(cost1, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS cost_dod_pct,
    round(CAST((purchases - pur1) * 100.0 / NULLIF(pur1, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS pur_dod_pct,
    round(CAST((revenue - rev1) * 100.0 / NULLIF(rev1, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS rev_dod_pct,
    round(CAST((roas_u - roas1) * 100.0 / NULLIF(roas1, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS roas_dod_pct,
    round(CAST((impressions - imp7) * 100.0 / NULLIF(imp7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS imp_wow_pct,
    round(CAST((clicks - clk7) * 100.0 / NULLIF(clk7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS clk_wow_pct,
    round(CAST((cost_krw - cost7) * 100.0 / NULLIF(cost7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS cost_wow_pct,
    round(CAST((purchases - pur7) * 100.0 / NULLIF(pur7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS pur_wow_pct,
    round(CAST((revenue - rev7) * 100.0 / NULLIF(rev7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS rev_wow_pct,
    round(CAST((roas_u - roas7) * 100.0 / NULLIF(roas7, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS roas_wow_pct,
    round(CAST((impressions - imp30) * 100.0 / NULLIF(imp30, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS imp_mom_pct,
    round(CAST((clicks - clk30) * 100.0 / NULLIF(clk30, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS clk_mom_pct,
    round(CAST((cost_krw - cost30) * 100.0 / NULLIF(cost30, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS cost_mom_pct,
    round(CAST((purchases - pur30) * 100.0 / NULLIF(pur30, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS pur_mom_pct,
    round(CAST((revenue - rev30) * 100.0 / NULLIF(rev30, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS rev_mom_pct,
    round(CAST((roas_u - roas30) * 100.0 / NULLIF(roas30, 0) AS DECIMAL(38, 10)), 1)::DOUBLE AS roas_mom_pct
  FROM l
)
SELECT event_date, impressions, clicks, cost_krw, purchases, revenue,
       round(CAST(clicks * 100.0 / NULLIF(impressions, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS ctr_pct,
       round(CAST(cost_krw / NULLIF(clicks, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cpc_krw,
       round(CAST(cost_krw / NULLIF(purchases, 0) AS DECIMAL(38, 10)), 0)::DOUBLE AS cpa_krw,
       round(CAST(roas_u AS DECIMAL(38, 10)), 2)::DOUBLE AS roas,
       round(CAST(purchases * 100.0 / NULLIF(clicks, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS click_cvr_pct,
       active_campaigns,
       imp_dod_pct, clk_dod_pct, cost_dod_pct, pur_dod_pct, rev_dod_pct, roas_dod_pct,
       imp_wow_pct, clk_wow_pct, cost_wow_pct, pur_wow_pct, rev_wow_pct, roas_wow_pct,
       imp_mom_pct, clk_mom_pct, cost_mom_pct, pur_mom_pct, rev_mom_pct, roas_mom_pct,
       CASE WHEN rev_wow_pct <= -20 THEN 'REVENUE_DROP' WHEN rev_wow_pct >= 20 THEN 'REVENUE_RISE'
            WHEN cost_wow_pct >= 30 THEN 'COST_RISE' WHEN cost_wow_pct <= -30 THEN 'COST_DROP'
            WHEN roas_wow_pct <= -15 THEN 'ROAS_DROP' ELSE 'NORMAL' END AS alert_status,
       CASE WHEN rev_wow_pct <= -20 AND cost_wow_pct >= 0 THEN 'CHECK_QUALITY'
            WHEN rev_wow_pct <= -20 AND cost_wow_pct < 0 THEN 'RESTORE_BUDGET'
            WHEN roas_wow_pct <= -15 THEN 'LOWER_BIDS'
            WHEN cost_wow_pct >= 30 AND rev_wow_pct >= 0 THEN 'KEEP_BUDGET'
            ELSE 'MONITOR' END AS recommended_action
FROM c
