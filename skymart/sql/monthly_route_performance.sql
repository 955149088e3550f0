WITH RECURSIVE
{warehouse},
r AS (
  SELECT (year(departure_date) * 100 + month(departure_date))::INTEGER AS month, departure_airport, arrival_airport,
         sum(ask)::DOUBLE AS total_ask, sum(boarded_count)::BIGINT AS total_passengers,
         sum(revenue)::DECIMAL(38,2) AS total_revenue, sum(rpk)::DOUBLE AS total_rpk
  FROM mart WHERE departure_date <> DATE '1970-01-01' GROUP BY 1, 2, 3 HAVING sum(revenue) > 0),
q AS (SELECT *, CASE WHEN (total_rpk) <> 0 THEN (total_revenue)::DOUBLE / (total_rpk) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS y, CASE WHEN (total_ask) <> 0 THEN (total_rpk)::DOUBLE / (total_ask) WHEN (total_rpk) > 0 THEN 'inf'::DOUBLE WHEN (total_rpk) < 0 THEN '-inf'::DOUBLE END AS lf,
             CASE WHEN (total_ask) <> 0 THEN (total_revenue)::DOUBLE / (total_ask) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS rk FROM r)
SELECT month, departure_airport || ' - ' || arrival_airport AS route, total_ask, total_passengers, total_revenue,
       y AS yield, lf AS load_factor, rk AS rask, CASE WHEN y >= 11 AND lf >= 0.7 THEN 'Healthy' WHEN y >= 11 THEN 'Demand Issue' WHEN lf >= 0.7 - 1e-6 THEN 'Pricing Issue' ELSE 'Poor' END AS performance
FROM q
