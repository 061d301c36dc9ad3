-- One day's events classified into referral channels, with session conversion.
WITH ev AS (
  SELECT try_strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS ref,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS src,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS med
  FROM web_events
  WHERE shard_date = DATE '2026-10-30' AND NOT is_intraday
), c AS (
  SELECT *, lower(COALESCE(ref, '')) AS r FROM ev
), k AS (
  SELECT event_date, user_pseudo_id, sid, event_name,
    CASE WHEN contains(r, 'chatgpt.com') OR contains(r, 'openai.com') THEN 'ai_chatgpt'
         WHEN contains(r, 'perplexity.ai') THEN 'ai_perplexity'
         WHEN contains(r, 'gemini.google.com') OR contains(r, 'bard.google') THEN 'ai_gemini'
         WHEN contains(r, 'copilot.microsoft') THEN 'ai_copilot'
         WHEN med = '(none)' AND ref IS NULL THEN 'direct_or_dark_social'
         WHEN contains(r, 'kakao') OR contains(r, 'band.us') OR contains(r, 't.me')
              OR contains(r, 'slack') OR contains(r, 'discord') THEN 'dark_social_messenger'
         WHEN src IS NOT NULL THEN src || ' / ' || COALESCE(med, '(none)')
         ELSE 'unclassified' END AS traffic_channel
  FROM c
), s AS (
  SELECT event_date, traffic_channel, user_pseudo_id, sid,
         MAX(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS atc,
         MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS pur
  FROM k GROUP BY ALL
), a AS (
  SELECT event_date, traffic_channel, COUNT(DISTINCT user_pseudo_id) AS users,
         COUNT(DISTINCT sid) AS sessions,
         CAST(SUM(atc) AS BIGINT) AS add_to_cart_sessions,
         CAST(SUM(pur) AS BIGINT) AS purchase_sessions
  FROM s GROUP BY event_date, traffic_channel
)
SELECT *, round(CAST(purchase_sessions * 100.0 / NULLIF(sessions, 0) AS DECIMAL(38, 10)), 2)::DOUBLE
            AS session_conversion_rate_pct
FROM a
