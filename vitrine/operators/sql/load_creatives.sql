-- The creative snapshot, one row per ad, from the latest landed copy of each ad record;
-- the stored table (repeats collapsed) when no ad records landed.
WITH rec AS (
  SELECT fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
  FROM ad_payloads WHERE endpoint = 'ads'
),
latest AS (SELECT arg_max(r, fetched_at) AS r, max(fetched_at) AS fetched_at FROM rec GROUP BY r ->> 'id'),
batch AS (
  SELECT r ->> 'id' AS ad_id, r ->> 'name' AS ad_name, r ->> 'status' AS status,
         r ->> 'effective_status' AS effective_status, r ->> 'adset_id' AS adset_id,
         r ->> '$.adset.name' AS adset_name, r ->> 'campaign_id' AS campaign_id,
         r ->> '$.campaign.name' AS campaign_name, r ->> '$.creative.id' AS creative_id,
         COALESCE(r ->> '$.creative.image_url', r ->> '$.creative.thumbnail_url') AS image_url,
         r ->> '$.creative.thumbnail_url' AS thumbnail_url, r ->> '$.creative.video_id' AS video_id,
         r ->> '$.creative.object_type' AS object_type,
         COALESCE(NULLIF(r ->> '$.creative.body', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.link_data.message', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.video_data.message', ''),
                  NULLIF(r ->> '$.creative.asset_feed_spec.bodies[0].text', '')) AS body_text,
         COALESCE(NULLIF(r ->> '$.creative.title', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.link_data.name', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.video_data.title', ''),
                  NULLIF(r ->> '$.creative.asset_feed_spec.titles[0].text', '')) AS title_text,
         COALESCE(NULLIF(r ->> '$.creative.object_story_spec.link_data.description', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.video_data.link_description', ''),
                  NULLIF(r ->> '$.creative.asset_feed_spec.descriptions[0].text', '')) AS description_text,
         COALESCE(NULLIF(r ->> '$.creative.object_story_spec.link_data.call_to_action.type', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.video_data.call_to_action.type', ''),
                  NULLIF(r ->> '$.creative.asset_feed_spec.call_to_action_types[0]', '')) AS call_to_action_type,
         COALESCE(NULLIF(r ->> '$.creative.object_story_spec.link_data.link', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.link_data.call_to_action.value.link', ''),
                  NULLIF(r ->> '$.creative.object_story_spec.video_data.call_to_action.value.link', ''),
                  NULLIF(r ->> '$.creative.asset_feed_spec.link_urls[0].website_url', '')) AS landing_url,
         fetched_at AS synced_at
  FROM latest
)
SELECT * FROM batch
UNION ALL
SELECT DISTINCT ad_id, ad_name, status, effective_status, adset_id, adset_name, campaign_id, campaign_name,
       creative_id, image_url, thumbnail_url, video_id, object_type, body_text, title_text, description_text,
       call_to_action_type, landing_url, synced_at
FROM creatives WHERE NOT EXISTS (SELECT 1 FROM batch)
