SELECT kind, code, count(DISTINCT flight_id)::BIGINT AS flights
FROM (
  SELECT 'airport' AS kind, departure_airport AS code, flight_id FROM flights
  UNION ALL SELECT 'airport', arrival_airport, flight_id FROM flights
  UNION ALL SELECT 'aircraft', aircraft_code, flight_id FROM flights WHERE aircraft_code IS NOT NULL) u
WHERE (kind = 'airport' AND code NOT IN (SELECT airport_code FROM airports))
   OR (kind = 'aircraft' AND code NOT IN (SELECT aircraft_code FROM aircrafts))
GROUP BY kind, code
