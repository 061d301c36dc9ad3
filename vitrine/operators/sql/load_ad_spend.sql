-- ad_spend after merging the landed spend batch by (event_date, platform, ad_id).
WITH rec AS (
  SELECT fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
  FROM ad_payloads WHERE endpoint = 'insights'
),
-- A record repeated across pages counts once, stamped with its latest page.
ins AS (SELECT r, max(fetched_at) AS fetched_at FROM rec GROUP BY CAST(r AS VARCHAR), r),
ads AS (
  SELECT arg_max(r ->> 'id', fetched_at) AS id, arg_max(r ->> 'url_tags', fetched_at) AS url_tags
  FROM (SELECT fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
        FROM ad_payloads WHERE endpoint = 'ads')
  GROUP BY r ->> 'id'
),
pairs AS (
  SELECT id, list_transform(
           list_filter(string_split(COALESCE(url_tags, ''), '&'), lambda p: strpos(p, '=') > 0),
           lambda p: {'k': lower(regexp_replace(split_part(p, '=', 1), '^\s+|\s+$', '', 'g')),
                 'v': regexp_replace(substr(p, strpos(p, '=') + 1), '^\s+|\s+$', '', 'g')}) AS kv
  FROM ads
),
utm AS (
  SELECT id,
         list_filter(kv, lambda x: x.k = 'utm_source')[-1].v AS utm_source,
         list_filter(kv, lambda x: x.k = 'utm_medium')[-1].v AS utm_medium,
         list_filter(kv, lambda x: x.k = 'utm_campaign')[-1].v AS utm_campaign
  FROM pairs
),
parsed AS (
  SELECT i.fetched_at, r ->> 'date_start' AS date_start, r ->> 'account_id' AS account_id,
         r ->> 'account_name' AS account_name, r ->> 'campaign_id' AS campaign_id,
         r ->> 'campaign_name' AS campaign_name, r ->> 'adset_id' AS adset_id,
         r ->> 'adset_name' AS adset_name, r ->> 'ad_id' AS ad_id, r ->> 'ad_name' AS ad_name,
         r ->> 'impressions' AS impressions, r ->> 'clicks' AS clicks, r ->> 'spend' AS spend,
         from_json(COALESCE(json_extract(r, '$.actions'), '[]'), '[{"action_type": "VARCHAR", "value": "VARCHAR"}]') AS acts,
         from_json(COALESCE(json_extract(r, '$.action_values'), '[]'), '[{"action_type": "VARCHAR", "value": "VARCHAR"}]') AS vals
  FROM ins i
),
batch AS (
  SELECT CAST(date_start AS DATE) AS event_date, 'meta' AS platform, account_id, account_name,
         campaign_id, campaign_name, adset_id, adset_name, p.ad_id, ad_name,
         COALESCE(NULLIF(u.utm_source, ''), 'facebook') AS utm_source,
         COALESCE(NULLIF(u.utm_medium, ''), 'cpc') AS utm_medium,
         COALESCE(NULLIF(u.utm_campaign, ''), campaign_name) AS utm_campaign,
         COALESCE(CAST(trunc(TRY_CAST(impressions AS DOUBLE)) AS BIGINT), 0) AS impressions,
         COALESCE(CAST(trunc(TRY_CAST(clicks AS DOUBLE)) AS BIGINT), 0) AS clicks,
         COALESCE(TRY_CAST(spend AS DECIMAL(38, 9)), 0) AS spend_krw,
         COALESCE(TRY_CAST(spend AS DECIMAL(38, 9)), 0) AS spend_original,
         'KRW' AS currency,
         CAST(COALESCE(list_sum(list_transform(
           list_filter(acts, lambda a: a.action_type IN ('purchase', 'omni_purchase', 'offsite_conversion.fb_pixel_purchase')),
           lambda a: CAST(trunc(TRY_CAST(a.value AS DOUBLE)) AS BIGINT))), 0) AS BIGINT) AS platform_conversions,
         CAST(COALESCE(list_sum(list_transform(
           list_filter(vals, lambda a: a.action_type IN ('purchase', 'omni_purchase', 'offsite_conversion.fb_pixel_purchase')),
           lambda a: TRY_CAST(a.value AS DOUBLE))), 0) AS DECIMAL(38, 9)) AS platform_revenue,
         fetched_at AS loaded_at
  FROM parsed p LEFT JOIN utm u ON u.id = p.ad_id
)
SELECT * FROM ad_spend s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.event_date = s.event_date AND b.platform = s.platform
                                            AND b.ad_id = s.ad_id)
UNION
SELECT * FROM batch
