SELECT flight_id, ticket_no, count(*)::BIGINT AS passes
FROM (SELECT DISTINCT * FROM boarding_passes) p
WHERE NOT EXISTS (SELECT 1 FROM ticket_flights t WHERE t.flight_id = p.flight_id AND t.ticket_no = p.ticket_no)
GROUP BY flight_id, ticket_no
