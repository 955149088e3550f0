WITH RECURSIVE
{warehouse},
fs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
             actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) AS rn
    FROM flight_statuses) WHERE rn = 1),
sept AS (
  SELECT f.*, CAST(f.scheduled_departure AS DATE) AS dd, s.status,
         (floor(epoch_us(s.actual_departure) / 60000000) - floor(epoch_us(f.scheduled_departure) / 60000000))::BIGINT AS delay
  FROM f LEFT JOIN fs s ON s.flight_id = f.flight_id
  WHERE CAST(f.scheduled_departure AS DATE) >= DATE '2016-09-01' AND CAST(f.scheduled_departure AS DATE) < DATE '2016-10-01'),
pu AS (SELECT departure_airport, arrival_airport, count(*)::BIGINT AS total_flights,
       (count(*) FILTER (WHERE delay <= 15))::DOUBLE / count(*) AS otp,
       avg(delay::DOUBLE) FILTER (WHERE delay > 0) AS avg_delay,
       (count(*) FILTER (WHERE status = 'Cancelled'))::BIGINT AS cancelled_flights FROM sept GROUP BY 1, 2),
ec AS (
  SELECT m.departure_airport, m.arrival_airport, sum(m.ask)::DOUBLE AS total_ask, sum(m.boarded_count)::BIGINT AS total_passengers,
         sum(m.revenue)::DECIMAL(38,2) AS total_revenue, sum(m.rpk)::DOUBLE AS total_rpk
  FROM mart m
  WHERE EXISTS (SELECT 1 FROM sept x WHERE x.flight_no = m.flight_no AND x.dd = m.departure_date
                AND x.departure_airport = m.departure_airport AND x.arrival_airport = m.arrival_airport)
  GROUP BY 1, 2 HAVING sum(m.revenue) > 0),
q AS (SELECT ec.*, CASE WHEN (total_rpk) <> 0 THEN (total_revenue)::DOUBLE / (total_rpk) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS y, CASE WHEN (total_ask) <> 0 THEN (total_rpk)::DOUBLE / (total_ask) WHEN (total_rpk) > 0 THEN 'inf'::DOUBLE WHEN (total_rpk) < 0 THEN '-inf'::DOUBLE END AS lf, CASE WHEN (total_ask) <> 0 THEN (total_revenue)::DOUBLE / (total_ask) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS rk
      FROM ec)
SELECT q.departure_airport || ' - ' || q.arrival_airport AS route, coalesce(a1.city, '') AS dep_city, coalesce(a2.city, '') AS arr_city,
       total_ask, total_passengers, total_revenue, y AS yield, lf AS load_factor, rk AS rask,
       CASE WHEN y >= 11 AND lf >= 0.7 THEN 'Healthy' WHEN y >= 11 THEN 'Demand Issue' WHEN lf >= 0.7 THEN 'Pricing Issue' ELSE 'Poor' END AS performance,
       pu.total_flights, pu.otp, pu.avg_delay, pu.cancelled_flights
FROM q JOIN pu ON pu.departure_airport = q.departure_airport AND pu.arrival_airport = q.arrival_airport
LEFT JOIN airports a1 ON a1.airport_code = q.departure_airport
LEFT JOIN airports a2 ON a2.airport_code = q.arrival_airport
ORDER BY otp, route
