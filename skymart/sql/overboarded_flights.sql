SELECT f.flight_id, f.flight_no, f.aircraft_code, coalesce(a.capacity, 0)::INTEGER AS capacity, b.boarded,
       (b.boarded - coalesce(a.capacity, 0))::BIGINT AS excess
FROM (SELECT DISTINCT flight_id, flight_no, aircraft_code FROM flights) f
JOIN (SELECT flight_id, count(DISTINCT ticket_no)::BIGINT AS boarded FROM boarding_passes GROUP BY flight_id) b ON b.flight_id = f.flight_id
LEFT JOIN aircrafts a ON a.aircraft_code = f.aircraft_code
WHERE b.boarded > coalesce(a.capacity, 0)
