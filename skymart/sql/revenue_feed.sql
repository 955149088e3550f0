WITH RECURSIVE
{warehouse}
SELECT departure_date, coalesce(departure_airport, '') AS departure_airport, coalesce(arrival_airport, '') AS arrival_airport,
       coalesce(aircraft_code, '') AS aircraft_code, coalesce(flight_no, '') AS flight_no, 0.0::DOUBLE AS ask,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue, 0::BIGINT AS boarded_count, 0.0::DOUBLE AS rpk
FROM tw GROUP BY 1, 2, 3, 4, 5
