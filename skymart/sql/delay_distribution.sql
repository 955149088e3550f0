WITH
f AS (SELECT DISTINCT * FROM flights),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
             actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) AS rn
    FROM flight_statuses) WHERE rn = 1),
ops AS (
  SELECT f.departure_airport, f.arrival_airport, f.scheduled_departure, s.status,
         (floor(epoch_us(s.actual_departure) / 60000000) - floor(epoch_us(f.scheduled_departure) / 60000000))::BIGINT AS delay,
         coalesce(s.status = 'Cancelled', false) AS cancelled
  FROM f LEFT JOIN s ON s.flight_id = f.flight_id)
SELECT (year(scheduled_departure) * 100 + month(scheduled_departure))::INTEGER AS month,
       departure_airport || ' - ' || arrival_airport AS route,
       count(*)::BIGINT AS total_flights,
       (count(*) FILTER (WHERE NOT cancelled AND delay < 0))::BIGINT AS early,
       (count(*) FILTER (WHERE NOT cancelled AND delay BETWEEN 0 AND 15))::BIGINT AS on_time,
       (count(*) FILTER (WHERE NOT cancelled AND delay > 15 AND delay <= 60))::BIGINT AS late_15_60,
       (count(*) FILTER (WHERE NOT cancelled AND delay > 60))::BIGINT AS late_over_60,
       (count(*) FILTER (WHERE cancelled))::BIGINT AS cancelled,
       (count(*) FILTER (WHERE NOT cancelled AND delay IS NULL))::BIGINT AS no_departure
FROM ops
GROUP BY 1, departure_airport, arrival_airport
