WITH RECURSIVE
{warehouse},
moved AS (
  SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no, coalesce(amount, 0) AS revenue, 0 AS boarded, 0.0::DOUBLE AS rpk
  FROM tw WHERE departure_date >= DATE '2016-09-01'
  UNION ALL
  SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no, 0, (boarding_no IS NOT NULL)::INTEGER, distance_km
  FROM pw WHERE hit AND departure_date >= DATE '2016-09-01'),
both_keys AS (
  SELECT departure_date, departure_airport, arrival_airport, coalesce(aircraft_code, '') AS aircraft_code, flight_no, revenue, boarded, rpk FROM moved
  UNION ALL
  SELECT DATE '1970-01-01', '', '', '', flight_no, -revenue, -boarded, 0.0 FROM moved)
SELECT departure_date, departure_airport, arrival_airport, aircraft_code, coalesce(flight_no, '') AS flight_no,
       sum(revenue)::DECIMAL(18,2) AS revenue, sum(boarded)::BIGINT AS boarded_count, sum(rpk)::DOUBLE AS rpk
FROM both_keys GROUP BY 1, 2, 3, 4, 5
HAVING sum(revenue) <> 0 OR sum(boarded) <> 0 OR abs(sum(rpk)) > 1e-6
