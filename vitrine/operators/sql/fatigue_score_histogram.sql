-- Ads per 20-point fatigue-score bucket.
WITH b AS (SELECT * FROM (VALUES (0, '0-19'), (1, '20-39'), (2, '40-59'), (3, '60-79'), (4, '80-100')) t(bucket, label)),
a AS (
  SELECT CAST(least(floor(COALESCE(fatigue_score, 0) / 20), 4) AS BIGINT) AS bucket, COUNT(*) AS ads
  FROM {{creative_fatigue}} cf GROUP BY 1
)
SELECT CAST(b.bucket AS BIGINT) AS bucket, label, CAST(COALESCE(ads, 0) AS BIGINT) AS ads
FROM b LEFT JOIN a ON CAST(b.bucket AS BIGINT) = a.bucket
