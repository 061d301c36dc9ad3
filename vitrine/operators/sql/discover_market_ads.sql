-- One row per keyword-discovered ad with its distinct matched keywords.
WITH h AS (SELECT * FROM library_ads WHERE search_keyword IS NOT NULL),
kw AS (SELECT ad_id, list_sort(list(DISTINCT search_keyword)) AS kws FROM h GROUP BY ad_id),
l AS (
  -- Hits tied on fetched_at: the greatest remaining columns in table order, NULL lowest.
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY ad_id
    ORDER BY fetched_at DESC, page_id DESC NULLS LAST, page_name DESC NULLS LAST, ad_creation_time DESC NULLS LAST,
           ad_delivery_start_time DESC NULLS LAST, ad_delivery_stop_time DESC NULLS LAST,
           ad_creative_bodies DESC NULLS LAST, ad_creative_link_titles DESC NULLS LAST,
           ad_creative_link_captions DESC NULLS LAST, ad_creative_link_descriptions DESC NULLS LAST,
           publisher_platforms DESC NULLS LAST, impressions DESC NULLS LAST, spend DESC NULLS LAST,
           currency DESC NULLS LAST, target_ages DESC NULLS LAST, target_gender DESC NULLS LAST,
           languages DESC NULLS LAST, ad_snapshot_url DESC NULLS LAST) AS rn FROM h)
  WHERE rn = 1
)
SELECT l.ad_id, page_id, page_name, array_to_string(kws, ',') AS matched_keywords,
       CAST(len(kws) AS BIGINT) AS keyword_count, ad_creation_time,
       ad_delivery_start_time AS delivery_start, ad_delivery_stop_time AS delivery_stop,
       CAST(CASE WHEN d.days IS NOT NULL THEN greatest(0, d.days) END AS BIGINT) AS running_days,
       ad_delivery_stop_time IS NULL AS is_currently_active, ad_snapshot_url AS snapshot_url,
       left(COALESCE(array_to_string(ad_creative_bodies, ' | '), ''), 2000) AS body_text,
       left(COALESCE(array_to_string(ad_creative_link_titles, ' | '), ''), 500) AS title_text,
       left(COALESCE(array_to_string(ad_creative_link_descriptions, ' | '), ''), 1000) AS description_text,
       ad_creative_link_captions[1] AS landing_url,
       COALESCE(array_to_string(publisher_platforms, ','), '') AS platforms,
       impressions.lower_bound AS impressions_lower, impressions.upper_bound AS impressions_upper,
       spend.lower_bound AS spend_lower, spend.upper_bound AS spend_upper, currency,
       COALESCE(to_json(target_ages)::VARCHAR, '[]') AS target_ages, target_gender,
       COALESCE(array_to_string(languages, ','), '') AS languages, fetched_at
FROM l JOIN kw USING (ad_id),
LATERAL (SELECT floor((epoch(COALESCE(try_strptime(ad_delivery_stop_time, '%Y-%m-%dT%H:%M:%S%z'),
                                      CASE WHEN ad_delivery_stop_time IS NULL THEN TIMESTAMPTZ '2026-11-01 00:00:00+00' END))
                       - epoch(try_strptime(ad_delivery_start_time, '%Y-%m-%dT%H:%M:%S%z'))) / 86400) AS days) d
