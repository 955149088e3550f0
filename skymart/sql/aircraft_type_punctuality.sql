WITH
f AS (SELECT DISTINCT * FROM flights),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
             actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) AS rn
    FROM flight_statuses) WHERE rn = 1),
ops AS (
  SELECT f.flight_id, f.flight_no, f.departure_airport, f.arrival_airport, f.aircraft_code, f.scheduled_departure,
         CAST(f.scheduled_departure AS DATE) AS departure_date, s.status, s.actual_departure, s.actual_arrival,
         (floor(epoch_us(s.actual_departure) / 60000000) - floor(epoch_us(f.scheduled_departure) / 60000000))::BIGINT AS delay
  FROM f LEFT JOIN s ON s.flight_id = f.flight_id)
SELECT coalesce(aircraft_code, '') AS aircraft_code, count(*)::BIGINT AS total_flights,
       (count(*) FILTER (WHERE delay <= 15))::DOUBLE / count(*) AS otp,
       avg(delay::DOUBLE) FILTER (WHERE delay > 0) AS avg_delay,
       (count(*) FILTER (WHERE status = 'Cancelled'))::BIGINT AS cancelled_flights
FROM ops GROUP BY 1
