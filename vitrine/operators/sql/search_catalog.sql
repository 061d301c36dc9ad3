-- The market catalog, longest-running first, first 100 rows.
WITH r AS (SELECT *, row_number() OVER (ORDER BY running_days DESC NULLS LAST, ad_id) AS rank FROM {{market_winners}} m)
SELECT rank, ad_id, page_name, winner_grade, running_days, body_text FROM r WHERE rank <= 100
