WITH RECURSIVE
{warehouse}
SELECT departure_date, coalesce(departure_airport, '') AS departure_airport, coalesce(arrival_airport, '') AS arrival_airport,
       coalesce(aircraft_code, '') AS aircraft_code, coalesce(flight_no, '') AS flight_no, 0.0::DOUBLE AS ask,
       0::DECIMAL(18,2) AS revenue, count(boarding_no)::BIGINT AS boarded_count, sum(distance_km)::DOUBLE AS rpk
FROM pw GROUP BY 1, 2, 3, 4, 5
