-- The staging table: one typed row per finalised event.
SELECT CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS local_date,
       try_strptime(event_date, '%Y%m%d')::DATE AS shard_event_date,
       make_timestamp(event_timestamp) AS event_ts, event_name, user_pseudo_id,
       user_first_touch_timestamp AS first_touch_ts,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
       list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_msec,
       list_filter(event_params, lambda p: p.key = 'percent_scrolled')[1].value.int_value AS percent_scrolled,
       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
       list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
       list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
       list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS param_source,
       list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS param_medium,
       list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS param_content,
       traffic_source.source AS ts_source, traffic_source.medium AS ts_medium, traffic_source.name AS ts_campaign,
       device.category AS device_category, geo.country AS country, geo.region AS region, geo.city AS city,
       list_filter(user_properties, lambda p: p.key = 'age_bracket')[1].value.string_value AS age_bracket,
       list_filter(user_properties, lambda p: p.key = 'gender')[1].value.string_value AS gender,
       list_filter(user_properties, lambda p: p.key = 'affinity_category')[1].value.string_value AS affinity,
       list_filter(user_properties, lambda p: p.key = 'in_market_segment')[1].value.string_value AS in_market,
       list_filter(user_properties, lambda p: p.key = 'life_event')[1].value.string_value AS life_event,
       ecommerce.purchase_revenue AS revenue, ecommerce.purchase_revenue_in_usd AS revenue_usd,
       ecommerce.total_item_quantity AS units, ecommerce.transaction_id AS transaction_id
FROM web_events WHERE NOT is_intraday
