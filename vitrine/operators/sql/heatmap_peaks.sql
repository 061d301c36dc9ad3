-- Peak cells, best and worst weekdays and top hours of the heatmap (sessions).
WITH c AS (SELECT day_of_week_num, hour_of_day, sessions::DOUBLE AS value FROM {{time_heatmap}} h),
m AS (SELECT AVG(value) AS mean FROM c),
cells AS (
  SELECT 'cell' AS kind, row_number() OVER (ORDER BY value DESC, day_of_week_num, hour_of_day) AS rank,
         day_of_week_num, hour_of_day, value, value / NULLIF(mean, 0) AS ratio, value / NULLIF(mean, 0) >= 5 AS flag
  FROM c, m
), d AS (SELECT day_of_week_num, SUM(value) AS value FROM c GROUP BY 1),
h AS (SELECT hour_of_day, SUM(value) AS value FROM c GROUP BY 1)
SELECT * FROM cells WHERE rank <= 3
UNION ALL SELECT 'weekday_best', 1, day_of_week_num, NULL, value, NULL, NULL
  FROM (SELECT * FROM d ORDER BY value DESC, day_of_week_num LIMIT 1)
UNION ALL SELECT 'weekday_worst', 1, day_of_week_num, NULL, value, NULL, NULL
  FROM (SELECT * FROM d ORDER BY value ASC, day_of_week_num LIMIT 1)
UNION ALL SELECT 'hour', rank, NULL, hour_of_day, value, NULL, NULL
  FROM (SELECT *, row_number() OVER (ORDER BY value DESC, hour_of_day) AS rank FROM h) WHERE rank <= 3
