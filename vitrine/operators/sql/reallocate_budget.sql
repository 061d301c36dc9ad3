-- Last week's placement budget moved from excluded and cut placements to boosted ones.
WITH p AS (
  SELECT placement, SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend, SUM(COALESCE(revenue, 0))::DOUBLE AS revenue,
         CAST(SUM(COALESCE(purchases, 0)) AS BIGINT) AS purchases
  FROM {{creative_placement}} x
  WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31' AND NOT contains(placement, 'unknown')
  GROUP BY placement
), a AS (
  SELECT *, COALESCE(revenue / NULLIF(spend, 0), 0) AS roas FROM p
), b AS (
  SELECT *, CASE WHEN spend >= 5000 AND purchases = 0 AND roas < 0.1 THEN 'exclude'
                 WHEN spend >= 5000 AND roas < 0.3 AND purchases <= 1 THEN 'cut'
                 WHEN spend >= 100000 AND roas >= 0.6 AND purchases >= 3 THEN 'boost' ELSE 'hold' END AS action
  FROM a
), f AS (
  SELECT *, CASE action WHEN 'exclude' THEN 0.0 WHEN 'cut' THEN 0.5 WHEN 'boost' THEN 1.2 ELSE 1.0 END AS factor FROM b
), t AS (
  SELECT SUM(spend - spend * factor) AS saving, COUNT(*) FILTER (WHERE action = 'boost') AS boosted FROM f
), n AS (
  SELECT f.*, CASE WHEN action = 'boost' THEN spend * factor + COALESCE(saving / NULLIF(boosted, 0), 0) ELSE spend * factor END AS new_spend,
         CASE WHEN action = 'boost' THEN 1.2 * revenue + 0.9 * revenue * COALESCE(saving / NULLIF(boosted, 0), 0) / spend
              ELSE revenue * factor END AS new_revenue
  FROM f, t
)
SELECT placement, spend, revenue, purchases, roas, action, factor, new_spend, new_revenue,
       COALESCE(new_revenue / NULLIF(new_spend, 0), 0) AS new_roas
FROM n
