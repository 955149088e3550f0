WITH RECURSIVE
{warehouse},
s AS (SELECT flight_no, departure_date, departure_airport, arrival_airport, sum(ask) AS ask, sum(revenue) AS revenue,
             sum(boarded_count) AS boarded_count, sum(rpk) AS rpk FROM mart GROUP BY 1, 2, 3, 4),
fl AS (SELECT DISTINCT flight_id, flight_no, CAST(scheduled_departure AS DATE) AS departure_date, departure_airport, arrival_airport FROM flights)
SELECT fl.flight_id, fl.flight_no, fl.departure_date, fl.departure_airport, fl.arrival_airport,
       coalesce(s.ask, 0)::DOUBLE AS ask, coalesce(s.revenue, 0)::DECIMAL(38,2) AS revenue,
       coalesce(s.boarded_count, 0)::BIGINT AS boarded_count, coalesce(s.rpk, 0)::DOUBLE AS rpk
FROM fl LEFT JOIN s ON s.flight_no = fl.flight_no AND s.departure_date = fl.departure_date
  AND s.departure_airport = fl.departure_airport AND s.arrival_airport = fl.arrival_airport
