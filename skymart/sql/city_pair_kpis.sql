WITH RECURSIVE
{warehouse},
r AS (
  SELECT coalesce(a1.city, '') AS dep_city, coalesce(a2.city, '') AS arr_city, sum(m.ask)::DOUBLE AS total_ask,
         sum(m.boarded_count)::BIGINT AS total_passengers, coalesce(sum(m.revenue), 0)::DECIMAL(38,2) AS total_revenue,
         sum(m.rpk)::DOUBLE AS total_rpk
  FROM mart m
  LEFT JOIN airports a1 ON a1.airport_code = m.departure_airport
  LEFT JOIN airports a2 ON a2.airport_code = m.arrival_airport
  WHERE m.departure_date >= DATE '2016-09-01' AND m.departure_date < DATE '2016-10-01'
  GROUP BY 1, 2)
SELECT *, CASE WHEN (total_rpk) <> 0 THEN (total_revenue)::DOUBLE / (total_rpk) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS yield, CASE WHEN (total_ask) <> 0 THEN (total_rpk)::DOUBLE / (total_ask) WHEN (total_rpk) > 0 THEN 'inf'::DOUBLE WHEN (total_rpk) < 0 THEN '-inf'::DOUBLE END AS load_factor FROM r
