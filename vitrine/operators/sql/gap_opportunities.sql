-- Untouched tags with market share over 10% and underused tags, five each.
WITH g AS (SELECT * FROM {{appeal_gap}} a),
k AS (
  SELECT 'untouched' AS kind, * FROM g WHERE gap_status = 'UNTOUCHED' AND market_share_pct > 10
  UNION ALL SELECT 'underused', * FROM g WHERE gap_status = 'UNDERUSED'
), r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY market_share_pct DESC, appeal_tag) AS rank FROM k)
SELECT kind, rank, appeal_tag, market_share_pct, own_share_pct, gap_pct FROM r WHERE rank <= 5
