-- Fill rate of the creative text fields (repeated rows collapsed).
WITH c AS (SELECT DISTINCT * FROM creatives),
f AS (
  SELECT 'body_text' AS field, body_text AS v FROM c
  UNION ALL SELECT 'title_text', title_text FROM c
  UNION ALL SELECT 'description_text', description_text FROM c
  UNION ALL SELECT 'call_to_action_type', call_to_action_type FROM c
  UNION ALL SELECT 'landing_url', landing_url FROM c
  UNION ALL SELECT 'image_url', image_url FROM c
)
SELECT field, COUNT(*) AS ads,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND regexp_replace(v, '^\s+|\s+$', '', 'g') <> '') AS filled,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND regexp_replace(v, '^\s+|\s+$', '', 'g') <> '') * 100.0
         / NULLIF(COUNT(*), 0) AS fill_pct
FROM f
GROUP BY field
