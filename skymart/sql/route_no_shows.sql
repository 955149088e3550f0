SELECT f.departure_airport, f.arrival_airport, count(*)::BIGINT AS booked, count(b.flight_id)::BIGINT AS boarded,
       (count(*) - count(b.flight_id))::DOUBLE / count(*) AS no_show_rate
FROM (SELECT DISTINCT flight_id, ticket_no FROM ticket_flights) s
JOIN (SELECT DISTINCT flight_id, departure_airport, arrival_airport FROM flights) f ON f.flight_id = s.flight_id
LEFT JOIN (SELECT DISTINCT flight_id, ticket_no FROM boarding_passes) b ON b.flight_id = s.flight_id AND b.ticket_no = s.ticket_no
GROUP BY 1, 2
