SELECT flight_id, count(*)::BIGINT AS segments, coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT * FROM ticket_flights) t
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = t.flight_id)
GROUP BY flight_id
