WITH
s AS (
  SELECT * FROM flight_statuses QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
    actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) = 1),
ops AS (
  SELECT f.*, year(f.scheduled_departure) * 100 + month(f.scheduled_departure) AS month, s.actual_departure, s.actual_arrival,
         epoch_us(s.actual_departure) // 60000000 - epoch_us(f.scheduled_departure) // 60000000 AS delay
  FROM (SELECT DISTINCT * FROM flights) f LEFT JOIN s USING (flight_id)),
r AS (
  SELECT flight_id, lower(trim(reason)) AS reason, greatest(coalesce(minutes, 0), 0) AS minutes FROM delay_reasons WHERE reason IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id, lower(trim(reason)) ORDER BY reported_at DESC NULLS LAST, minutes DESC NULLS LAST) = 1),
total AS (SELECT flight_id, sum(minutes) AS total FROM r GROUP BY 1 HAVING sum(minutes) > 0),
late AS (SELECT * FROM ops WHERE delay > 15),
shares AS (
  SELECT month, departure_airport, reason, delay * minutes / total AS share FROM late JOIN r USING (flight_id) JOIN total USING (flight_id) WHERE minutes > 0
  UNION ALL
  SELECT month, departure_airport, 'unexplained', delay FROM late WHERE flight_id NOT IN (SELECT flight_id FROM total WHERE flight_id IS NOT NULL))
SELECT month, departure_airport, reason, count(*) AS late_flights, sum(share)::DOUBLE AS delay_minutes FROM shares GROUP BY 1, 2, 3
