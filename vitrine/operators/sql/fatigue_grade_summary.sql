-- Ads, lifetime spend and recent spend per dashboard grade.
WITH g AS (SELECT * FROM (VALUES ('CRITICAL', 0), ('HIGH', 1), ('MEDIUM', 2), ('LOW', 3), ('HEALTHY', 4),
                                 ('NO_SPEND', 5)) t(grade, o)),
f AS (
  SELECT CASE WHEN fatigue_grade IS NULL THEN 'HEALTHY' WHEN fatigue_grade = 'INSUFFICIENT' THEN 'NO_SPEND'
              ELSE fatigue_grade END AS grade, life_spend, recent_spend
  FROM {{creative_fatigue}} cf
), a AS (SELECT grade, COUNT(*) AS ads, SUM(life_spend) AS ls, SUM(recent_spend) AS rs FROM f GROUP BY grade)
SELECT g.grade, CAST(COALESCE(ads, 0) AS BIGINT) AS ads, COALESCE(ls, 0)::DOUBLE AS life_spend,
       COALESCE(rs, 0)::DOUBLE AS recent_spend
FROM g LEFT JOIN a USING (grade)
