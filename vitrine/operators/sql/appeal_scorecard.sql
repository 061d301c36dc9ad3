-- Appeal tags over last week, with best, click-bait and retire marks.
WITH t AS (
  SELECT appeal_tag, CAST(MAX(creative_count) AS BIGINT) AS creative_count,
         SUM(COALESCE(spend_krw, 0))::DOUBLE AS spend_krw, CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS impressions,
         CAST(SUM(COALESCE(clicks, 0)) AS BIGINT) AS clicks, CAST(SUM(COALESCE(ga_sessions, 0)) AS BIGINT) AS ga_sessions,
         CAST(SUM(COALESCE(ga_purchases, 0)) AS BIGINT) AS ga_purchases, SUM(COALESCE(ga_revenue, 0))::DOUBLE AS ga_revenue
  FROM {{creative_appeal}} a WHERE event_date BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
  GROUP BY appeal_tag
), r AS (
  SELECT *, COALESCE(clicks * 100.0 / NULLIF(impressions, 0), 0) AS ctr_pct,
         COALESCE(ga_revenue / NULLIF(spend_krw, 0), 0) AS ga_roas,
         COALESCE(ga_purchases * 100.0 / NULLIF(ga_sessions, 0), 0) AS ga_cvr_pct, spend_krw > 10000 AS elig
  FROM t
), e AS (
  SELECT COUNT(*) AS n,
         arg_min(appeal_tag, (-ga_roas, appeal_tag)) AS b_roas, arg_min(appeal_tag, (-ctr_pct, appeal_tag)) AS b_ctr,
         arg_min(appeal_tag, (-ga_cvr_pct, appeal_tag)) AS b_cvr,
         arg_min(appeal_tag, (ga_roas, appeal_tag)) AS w_tag,
         list_sort(list(ctr_pct), 'DESC') AS ctrs
  FROM r WHERE elig
)
SELECT appeal_tag, creative_count, spend_krw, impressions, clicks, ga_sessions, ga_purchases, ga_revenue, ctr_pct,
       ga_roas, ga_cvr_pct,
       COALESCE(n >= 2 AND appeal_tag = b_roas, FALSE) AS best_roas,
       COALESCE(n >= 2 AND appeal_tag = b_ctr, FALSE) AS best_ctr,
       COALESCE(n >= 2 AND appeal_tag = b_cvr, FALSE) AS best_cvr,
       COALESCE(n >= 2 AND elig AND ctr_pct > ctrs[CAST(floor(n / 2) AS BIGINT) + 1] AND ga_roas < 0.3, FALSE) AS clickbait,
       COALESCE(n >= 2 AND appeal_tag = w_tag AND spend_krw > 50000 AND ga_roas < 0.2, FALSE) AS retire
FROM r, e
