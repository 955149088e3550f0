WITH RECURSIVE
{warehouse},
r AS (
  SELECT departure_airport, arrival_airport, sum(ask) AS sum_ask, sum(boarded_count)::BIGINT AS pax,
         sum(revenue) AS rev, sum(rpk) AS rpk
  FROM mart WHERE departure_date >= DATE '2016-09-01' AND departure_date < DATE '2016-10-01'
  GROUP BY departure_airport, arrival_airport
  HAVING sum(revenue) > 0),
q AS (SELECT *, CASE WHEN (rpk) <> 0 THEN (rev)::DOUBLE / (rpk) WHEN (rev) > 0 THEN 'inf'::DOUBLE WHEN (rev) < 0 THEN '-inf'::DOUBLE END AS y, CASE WHEN (sum_ask) <> 0 THEN (rpk)::DOUBLE / (sum_ask) WHEN (rpk) > 0 THEN 'inf'::DOUBLE WHEN (rpk) < 0 THEN '-inf'::DOUBLE END AS lf, CASE WHEN (sum_ask) <> 0 THEN (rev)::DOUBLE / (sum_ask) WHEN (rev) > 0 THEN 'inf'::DOUBLE WHEN (rev) < 0 THEN '-inf'::DOUBLE END AS rk FROM r)
SELECT departure_airport || ' - ' || arrival_airport AS route, coalesce(a1.city, '') AS dep_city, coalesce(a2.city, '') AS arr_city,
       CASE WHEN isinf(sum_ask) THEN sum_ask ELSE round_even(round((sum_ask) * 1, 6), 0) / 1 END AS total_ask, pax AS total_passengers, rev::DECIMAL(38,2) AS total_revenue,
       CASE WHEN isinf(y) THEN y ELSE round_even(round((y) * 100, 6), 0) / 100 END AS yield, CASE WHEN isinf(lf) THEN lf ELSE round_even(round((lf) * 10000, 6), 0) / 10000 END AS load_factor, CASE WHEN isinf(rk) THEN rk ELSE round_even(round((rk) * 100, 6), 0) / 100 END AS rask,
       CASE WHEN y >= 11 AND lf >= 0.7 THEN 'Healthy' WHEN y >= 11 THEN 'Demand Issue' WHEN lf >= 0.7 - 1e-6 THEN 'Pricing Issue' ELSE 'Poor' END AS performance
FROM q
LEFT JOIN airports a1 ON a1.airport_code = q.departure_airport
LEFT JOIN airports a2 ON a2.airport_code = q.arrival_airport
ORDER BY rev::DOUBLE - 7.7 * sum_ask, route
