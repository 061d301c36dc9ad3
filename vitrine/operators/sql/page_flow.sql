-- Steps between the pages of each session, entries and exits included.
WITH views AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
         regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*') AS page
  FROM web_events WHERE NOT is_intraday AND event_name = 'page_view'
), ordered AS (
  SELECT u, s, t, page, lag(page) OVER w AS before, lead(page) OVER w AS after
  FROM views WHERE u IS NOT NULL AND s IS NOT NULL AND page <> '' WINDOW w AS (PARTITION BY u, s ORDER BY t, page)
), steps AS (
  SELECT u, s, COALESCE(before, '(start)') AS from_page, page AS to_page FROM ordered WHERE before IS DISTINCT FROM page
  UNION ALL
  SELECT u, s, page, '(exit)' FROM ordered WHERE after IS NULL
), counted AS (
  SELECT from_page, to_page, COUNT(*) AS moves, COUNT(DISTINCT (u, s)) AS sessions FROM steps GROUP BY ALL
)
SELECT *, moves * 100.0 / SUM(moves) OVER (PARTITION BY from_page) AS share_pct FROM counted
