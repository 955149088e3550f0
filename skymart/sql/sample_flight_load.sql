WITH RECURSIVE
{warehouse}
SELECT flight_id, flight_no, departure_airport, arrival_airport, aircraft_code, departure_date, distance_km, ask::DOUBLE AS ask
FROM enr WHERE flight_id IN (SELECT flight_id FROM (SELECT DISTINCT * FROM flights) ORDER BY flight_id LIMIT 20)
