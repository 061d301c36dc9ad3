-- The typed daily per-ad insight table from landed insight pages.
WITH pages AS (
  SELECT fetched_at, endpoint, json_extract(body, '$.data') AS data FROM ad_payloads
), recs AS (
  SELECT fetched_at, unnest(CAST(data AS JSON[])) AS r FROM pages WHERE endpoint = 'insights'
), ins AS (
  SELECT fetched_at, r, r->>'date_start' AS ds, r->>'ad_id' AS ad_id FROM recs
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, ad_id ORDER BY fetched_at DESC, CAST(r AS VARCHAR) DESC) AS rn FROM ins)
  WHERE rn = 1
), ads AS (
  SELECT r->>'id' AS id, arg_max(r->>'name', fetched_at) AS name
  FROM (SELECT fetched_at, unnest(CAST(data AS JSON[])) AS r FROM pages WHERE endpoint = 'ads') GROUP BY 1
), acts AS (
  SELECT one.ds, one.ad_id, a.key AS list_name, a.ord, e->>'action_type' AS t, e->>'value' AS v
  FROM one, LATERAL (SELECT * FROM (VALUES ('actions'), ('action_values'), ('video_p25_watched_actions'),
                                           ('video_p50_watched_actions'), ('video_p75_watched_actions'),
                                           ('video_p100_watched_actions'), ('video_avg_time_watched_actions')) k(key)) k2,
       LATERAL (SELECT k2.key AS key, generate_subscripts(CAST(json_extract(one.r, '$.' || k2.key) AS JSON[]), 1) AS ord,
                       unnest(CAST(json_extract(one.r, '$.' || k2.key) AS JSON[])) AS e) a
), pick AS (
  SELECT ds, ad_id,
    COALESCE(CAST(TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'actions' AND t = 'offsite_conversion.fb_pixel_purchase') AS DOUBLE) AS BIGINT)
             , CASE WHEN COUNT(*) FILTER (WHERE list_name = 'actions' AND t = 'offsite_conversion.fb_pixel_purchase') > 0 THEN 0 END,
             CAST(TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'actions' AND t = 'onsite_web_purchase') AS DOUBLE) AS BIGINT),
             CASE WHEN COUNT(*) FILTER (WHERE list_name = 'actions' AND t = 'onsite_web_purchase') > 0 THEN 0 END, 0) AS purchases,
    COALESCE(TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'action_values' AND t = 'offsite_conversion.fb_pixel_purchase') AS DOUBLE),
             CASE WHEN COUNT(*) FILTER (WHERE list_name = 'action_values' AND t = 'offsite_conversion.fb_pixel_purchase') > 0 THEN 0.0 END,
             TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'action_values' AND t = 'onsite_web_purchase') AS DOUBLE),
             CASE WHEN COUNT(*) FILTER (WHERE list_name = 'action_values' AND t = 'onsite_web_purchase') > 0 THEN 0.0 END, 0.0) AS value,
    COALESCE(CAST(TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'actions' AND t = 'add_to_cart') AS DOUBLE) AS BIGINT), 0) AS atc,
    COALESCE(CAST(TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'actions' AND t = 'initiate_checkout') AS DOUBLE) AS BIGINT), 0) AS ic,
    COALESCE(CAST(TRY_CAST(arg_min(v, ord) FILTER (WHERE list_name = 'actions' AND t = 'view_content') AS DOUBLE) AS BIGINT), 0) AS vc,
    COALESCE(SUM(COALESCE(CAST(TRY_CAST(v AS DOUBLE) AS BIGINT), 0)) FILTER (WHERE list_name = 'video_p25_watched_actions'), 0) AS p25,
    COALESCE(SUM(COALESCE(CAST(TRY_CAST(v AS DOUBLE) AS BIGINT), 0)) FILTER (WHERE list_name = 'video_p50_watched_actions'), 0) AS p50,
    COALESCE(SUM(COALESCE(CAST(TRY_CAST(v AS DOUBLE) AS BIGINT), 0)) FILTER (WHERE list_name = 'video_p75_watched_actions'), 0) AS p75,
    COALESCE(SUM(COALESCE(CAST(TRY_CAST(v AS DOUBLE) AS BIGINT), 0)) FILTER (WHERE list_name = 'video_p100_watched_actions'), 0) AS p100,
    COALESCE(SUM(COALESCE(CAST(TRY_CAST(v AS DOUBLE) AS BIGINT), 0)) FILTER (WHERE list_name = 'video_avg_time_watched_actions'), 0) AS avgw
  FROM acts GROUP BY ds, ad_id
)
SELECT CAST(one.ds AS DATE) AS event_date, CAST(r->>'date_stop' AS DATE) AS date_end, one.ad_id,
       COALESCE(NULLIF(r->>'ad_name', ''), ads.name) AS ad_name, r->>'adset_id' AS adset_id, r->>'adset_name' AS adset_name,
       r->>'campaign_id' AS campaign_id, r->>'campaign_name' AS campaign_name,
       COALESCE(CAST(TRY_CAST(r->>'impressions' AS DOUBLE) AS BIGINT), 0) AS impressions,
       COALESCE(CAST(TRY_CAST(r->>'reach' AS DOUBLE) AS BIGINT), 0) AS reach,
       COALESCE(TRY_CAST(r->>'frequency' AS DOUBLE), 0) AS frequency,
       COALESCE(CAST(TRY_CAST(r->>'clicks' AS DOUBLE) AS BIGINT), 0) AS clicks,
       COALESCE(CAST(TRY_CAST(r->>'inline_link_clicks' AS DOUBLE) AS BIGINT), 0) AS inline_link_clicks,
       COALESCE(TRY_CAST(r->>'spend' AS DOUBLE), 0) AS spend_original,
       COALESCE(TRY_CAST(r->>'spend' AS DOUBLE), 0) * CASE WHEN r->>'account_currency' = 'KRW' THEN 1 ELSE 1350 END AS spend_krw,
       r->>'account_currency' AS currency,
       COALESCE(TRY_CAST(r->>'cpc' AS DOUBLE), 0) AS cpc, COALESCE(TRY_CAST(r->>'cpm' AS DOUBLE), 0) AS cpm,
       COALESCE(TRY_CAST(r->>'ctr' AS DOUBLE), 0) AS ctr,
       COALESCE(purchases, 0) AS meta_purchases,
       COALESCE(value, 0.0) * CASE WHEN r->>'account_currency' = 'KRW' THEN 1 ELSE 1350 END AS meta_purchase_value,
       COALESCE(atc, 0) AS meta_add_to_cart, COALESCE(ic, 0) AS meta_initiate_checkout, COALESCE(vc, 0) AS meta_view_content,
       COALESCE(p25, 0) AS video_p25, COALESCE(p50, 0) AS video_p50, COALESCE(p75, 0) AS video_p75,
       COALESCE(p100, 0) AS video_p100, COALESCE(avgw, 0) AS video_avg_watch_sec
FROM one LEFT JOIN pick USING (ds, ad_id) LEFT JOIN ads ON ads.id = one.ad_id
