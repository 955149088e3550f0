WITH
s AS (
  SELECT * FROM flight_statuses QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
    actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) = 1),
ops AS (
  SELECT f.*, year(f.scheduled_departure) * 100 + month(f.scheduled_departure) AS month, s.actual_departure, s.actual_arrival,
         epoch_us(s.actual_departure) // 60000000 - epoch_us(f.scheduled_departure) // 60000000 AS delay
  FROM (SELECT DISTINCT * FROM flights) f LEFT JOIN s USING (flight_id)),
plan AS (SELECT flight_id, max((assigned_at, airframe_id))[2] AS airframe_id FROM airframe_assignments GROUP BY 1),
flown AS (
  SELECT *, row_number() OVER w AS nth, epoch_us(lag(actual_arrival) OVER w) // 60000000 - epoch_us(scheduled_departure) // 60000000 + 30 AS overrun
  FROM ops JOIN plan USING (flight_id) WHERE actual_departure IS NOT NULL
  WINDOW w AS (PARTITION BY airframe_id ORDER BY scheduled_departure, flight_id)),
hit AS (SELECT *, CASE WHEN overrun > 0 AND delay > 0 THEN least(overrun, delay) ELSE 0 END AS knock_on FROM flown),
starts AS (SELECT *, max(CASE WHEN knock_on = 0 THEN nth END) OVER (PARTITION BY airframe_id ORDER BY nth) AS start FROM hit)
SELECT arg_min(flight_id, nth) AS flight_id, airframe_id, arg_min(departure_airport, nth) AS departure_airport, arg_min(delay, nth) AS delay_minutes,
       arg_max(flight_id, nth) AS last_flight_id, count(*) - 1 AS hit_flights, sum(knock_on) AS knock_on_minutes
FROM starts GROUP BY airframe_id, start HAVING count(*) > 1
