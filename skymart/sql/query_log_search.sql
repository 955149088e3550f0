SELECT event_time, query, query_id FROM query_log
WHERE "user" = 'etl_loader' AND is_initial_query AND type = 'QueryFinish' AND query LIKE '%boarding_passes%'
ORDER BY event_time DESC, query_id LIMIT 100
