-- Market ads per winner grade, every grade present.
WITH g AS (SELECT * FROM (VALUES ('SUPER_WINNER', 0), ('WINNER', 1), ('GROWING', 2), ('TESTING', 3),
                                 ('QUICK_KILL', 4), ('CONCLUDED', 5), ('UNKNOWN', 6)) t(winner_grade, o)),
c AS (SELECT winner_grade, COUNT(*) AS ads FROM {{market_winners}} m GROUP BY winner_grade)
SELECT g.winner_grade, CAST(COALESCE(c.ads, 0) AS BIGINT) AS ads FROM g LEFT JOIN c USING (winner_grade)
