-- Creative images to download and landing pages of the 50 longest-running
-- active market winners to capture (nothing stored yet).
WITH img AS (
  SELECT DISTINCT 'creative_image' AS kind, ad_id, image_url AS url, NULL::BIGINT AS rank
  FROM creatives WHERE image_url IS NOT NULL
), w AS (
  SELECT *, row_number() OVER (ORDER BY running_days DESC NULLS LAST, ad_id) AS rank
  FROM {{market_winners}} m
  WHERE winner_grade IN ('SUPER_WINNER', 'WINNER') AND is_currently_active
    AND (landing_url IS NOT NULL OR snapshot_url IS NOT NULL)
), cap AS (
  SELECT 'landing_capture' AS kind, ad_id,
         CASE WHEN starts_with(landing_url, 'http') THEN landing_url
              WHEN starts_with(snapshot_url, 'http') THEN snapshot_url END AS url, rank
  FROM w WHERE rank <= 50
)
SELECT * FROM img UNION ALL SELECT * FROM cap WHERE url IS NOT NULL
