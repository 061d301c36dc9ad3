-- The three appeal tags used by the most winning market ads.
WITH t AS (
  SELECT unnest(appeal_tags) AS appeal_tag, ad_id FROM {{market_winners}} m
  WHERE winner_grade IN ('SUPER_WINNER', 'WINNER')
), a AS (SELECT appeal_tag, COUNT(DISTINCT ad_id) AS ads FROM t GROUP BY appeal_tag),
r AS (SELECT row_number() OVER (ORDER BY ads DESC, appeal_tag) AS rank, appeal_tag, ads FROM a)
SELECT * FROM r WHERE rank <= 3
