SELECT count(DISTINCT departure_airport)::BIGINT AS departure_airports, count(*)::BIGINT AS flights_with_aircraft
FROM flights WHERE aircraft_code IS NOT NULL
