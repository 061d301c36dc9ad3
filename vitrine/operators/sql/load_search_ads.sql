-- Stored rows survive unless a later batch of their brand spans their date;
-- batch rows survive unless a later batch of the brand spans theirs; then
-- rows before as_of - 180 days are expired.
WITH ranges AS (
  SELECT brand, fetched_at, MIN(event_date) AS lo, MAX(event_date) AS hi
  FROM search_batches GROUP BY brand, fetched_at
), kept AS (
  SELECT s.* FROM search_ads s
  WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE r.brand = s.brand AND s.event_date BETWEEN r.lo AND r.hi)
), fresh AS (
  SELECT b.* EXCLUDE (fetched_at) FROM search_batches b
  WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE r.brand = b.brand AND r.fetched_at > b.fetched_at
                                             AND b.event_date BETWEEN r.lo AND r.hi)
)
SELECT event_date, brand, customer_id, campaign_id, campaign_name, campaign_type, adgroup_id,
       adgroup_name, keyword_id, keyword, keyword_status, bid_amt, impressions, clicks, cost_krw,
       conversions, conversion_value, ctr, cpc, avg_rank, device, grain
FROM (SELECT * FROM kept UNION ALL SELECT * FROM fresh)
WHERE event_date >= DATE '2026-05-05'
