-- Rebound, declining, winner, loser or monitor per ad in its ad set.
WITH cp AS (SELECT * FROM {{creative_performance}} x),
cur AS (
  SELECT ad_id, MIN(adset_name) AS adset_name, SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw,
         COALESCE(SUM(COALESCE(ga_revenue, 0)) / NULLIF(SUM(COALESCE(spend_krw, 0)), 0), 0) AS ga_roas
  FROM cp WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31' GROUP BY ad_id
), prev AS (
  SELECT ad_id, MIN(adset_name) AS adset_name, SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw,
         COALESCE(SUM(COALESCE(ga_revenue, 0)) / NULLIF(SUM(COALESCE(spend_krw, 0)), 0), 0) AS ga_roas
  FROM cp WHERE event_date BETWEEN DATE '2026-10-18' AND DATE '2026-10-24' GROUP BY ad_id
), cj AS (
  SELECT *, COUNT(*) OVER (PARTITION BY adset_name) AS n, MAX(ga_roas) OVER (PARTITION BY adset_name) AS best FROM cur
), pj AS (
  SELECT *, COUNT(*) OVER (PARTITION BY adset_name) AS n, MAX(ga_roas) OVER (PARTITION BY adset_name) AS best FROM prev
), j AS (
  SELECT c.adset_name, c.ad_id, c.spend_krw, c.ga_roas, p.ga_roas AS prev_ga_roas, p.ad_id IS NOT NULL AS had_prev,
         c.ga_roas >= c.best AND c.ga_roas >= 0.5 AS win,
         COALESCE(p.spend_krw >= 10000 AND p.n >= 2 AND p.ga_roas >= p.best AND p.ga_roas >= 0.5, FALSE) AS was
  FROM cj c LEFT JOIN pj p USING (ad_id)
  WHERE c.spend_krw >= 10000 AND c.n >= 2
)
SELECT adset_name, ad_id, spend_krw, ga_roas, prev_ga_roas,
       CASE WHEN win AND NOT was AND had_prev THEN 'rebound'
            WHEN was AND NOT win AND ga_roas < 0.3 THEN 'declining'
            WHEN win THEN 'winner'
            WHEN spend_krw > 50000 AND ga_roas < 0.2 THEN 'loser' ELSE 'monitor' END AS verdict
FROM j
