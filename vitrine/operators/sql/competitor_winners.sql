-- Watched competitors' ads graded by longevity and tagged with appeal themes.
WITH c AS (SELECT * FROM {{load_competitor_ads}} l),
tags AS (
  SELECT c.competitor_name, c.ad_id, list_sort(list(DISTINCT x.tag)) AS appeal_tags
  FROM c JOIN lexicon x ON x.scope = 'competitor'
   AND regexp_matches(lower(COALESCE(c.body_text, '') || ' ' || COALESCE(c.title_text, '')), x.pattern)
  GROUP BY c.competitor_name, c.ad_id
)
SELECT c.competitor_name, c.ad_id, page_name, delivery_start, delivery_stop, running_days, is_currently_active,
       snapshot_url, body_text, title_text, platforms,
       CASE WHEN is_currently_active AND running_days >= 60 THEN 'SUPER_WINNER'
            WHEN is_currently_active AND running_days >= 30 THEN 'WINNER'
            WHEN is_currently_active AND running_days >= 14 THEN 'GROWING'
            WHEN NOT is_currently_active AND running_days < 7 THEN 'QUICK_KILL'
            ELSE 'MONITORING' END AS winner_grade,
       COALESCE(appeal_tags, []::VARCHAR[]) AS appeal_tags, CAST(COALESCE(len(appeal_tags), 0) AS BIGINT) AS appeal_count
FROM c LEFT JOIN tags USING (competitor_name, ad_id)
