-- Last week's ads with spend ranked by platform ROAS, top 24.
WITH p AS (SELECT * FROM {{creative_performance}} cp WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'),
a AS (
  SELECT ad_id, SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw, SUM(COALESCE(meta_purchase_value, 0)) AS v,
         SUM(COALESCE(ga_revenue, 0)) AS gr, SUM(COALESCE(clicks, 0)) AS c, SUM(COALESCE(impressions, 0)) AS i
  FROM p GROUP BY ad_id
), c AS (
  SELECT ad_id, MIN(ad_name) AS ad_name, MIN(body_text) AS body_text, MIN(image_url) AS image_url
  FROM (SELECT DISTINCT * FROM creatives) GROUP BY ad_id
), r AS (
  SELECT a.ad_id, spend_krw, v / spend_krw AS meta_roas, COALESCE(gr / NULLIF(spend_krw, 0), 0) AS ga_roas,
         COALESCE(c * 100.0 / NULLIF(i, 0), 0) AS ctr_pct
  FROM a WHERE spend_krw > 0
), k AS (SELECT *, row_number() OVER (ORDER BY meta_roas DESC, spend_krw DESC, ad_id) AS rank FROM r)
SELECT rank, k.ad_id, c.ad_name, spend_krw, meta_roas, ga_roas, ctr_pct, c.body_text, c.image_url
FROM k LEFT JOIN c USING (ad_id) WHERE rank <= 24
