-- Per-brand audit of the landed search-ad batches.
SELECT brand, COUNT(*) AS rows, COUNT(DISTINCT fetched_at) AS fetches,
       MIN(event_date) AS first_date, MAX(event_date) AS last_date,
       SUM(cost_krw) AS cost_krw, SUM(conversion_value) AS revenue,
       SUM(conversion_value) / NULLIF(SUM(cost_krw), 0) AS roas
FROM search_batches
GROUP BY brand
