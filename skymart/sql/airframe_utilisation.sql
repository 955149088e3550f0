WITH
s AS (
  SELECT * FROM flight_statuses QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
    actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) = 1),
ops AS (
  SELECT f.*, year(f.scheduled_departure) * 100 + month(f.scheduled_departure) AS month, s.actual_departure, s.actual_arrival,
         epoch_us(s.actual_departure) // 60000000 - epoch_us(f.scheduled_departure) // 60000000 AS delay
  FROM (SELECT DISTINCT * FROM flights) f LEFT JOIN s USING (flight_id)),
plan AS (SELECT flight_id, max((assigned_at, airframe_id))[2] AS airframe_id FROM airframe_assignments GROUP BY 1),
sold AS (SELECT flight_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM ticket_flights) GROUP BY 1),
flown AS (
  SELECT *, lag(flight_id) OVER w IS NOT NULL AND lag(arrival_airport) OVER w IS DISTINCT FROM departure_airport AS moved
  FROM ops JOIN plan USING (flight_id) LEFT JOIN sold USING (flight_id) WHERE actual_arrival > actual_departure
  WINDOW w AS (PARTITION BY airframe_id ORDER BY actual_departure, flight_id))
SELECT month, airframe_id, count(*) AS flights, count(DISTINCT actual_departure::DATE) AS days_flown,
       sum(epoch_us(actual_arrival) - epoch_us(actual_departure)) / 3.6e9 AS block_hours, coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount), 0)::DOUBLE / (sum(epoch_us(actual_arrival) - epoch_us(actual_departure)) / 3.6e9) AS revenue_per_hour,
       count(*) FILTER (moved) AS relocations
FROM flown GROUP BY 1, 2
