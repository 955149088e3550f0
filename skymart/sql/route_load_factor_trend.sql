WITH RECURSIVE
{warehouse},
r AS (
  SELECT date_trunc('month', departure_date) AS m, departure_airport AS dep, arrival_airport AS arr,
         sum(ask) AS a, sum(revenue)::DOUBLE AS v, sum(rpk) AS k
  FROM mart WHERE departure_date <> DATE '1970-01-01' GROUP BY 1, 2, 3 HAVING sum(revenue) > 0),
q AS (SELECT *, CASE WHEN k <> 0 THEN (v)::DOUBLE / k WHEN v > 0 THEN 'inf'::DOUBLE WHEN v < 0 THEN '-inf'::DOUBLE END AS y, CASE WHEN a <> 0 THEN (k)::DOUBLE / a WHEN k > 0 THEN 'inf'::DOUBLE WHEN k < 0 THEN '-inf'::DOUBLE END AS lf FROM r),
p AS (
  SELECT *, CASE WHEN y >= 11 AND lf >= 0.7 - 1e-9 THEN 'Healthy' WHEN y >= 11 THEN 'Demand Issue'
                 WHEN lf >= 0.7 - 1e-6 THEN 'Pricing Issue' ELSE 'Poor' END AS label FROM q)
SELECT (year(n.m) * 100 + month(n.m))::INTEGER AS month, n.dep || ' - ' || n.arr AS route, n.lf AS load_factor, n.y AS yield,
       n.label AS performance, b.label AS previous_performance,
       CASE WHEN isfinite(n.lf) AND isfinite(b.lf) THEN CASE WHEN abs(n.lf - b.lf) < 1e-9 THEN 0 ELSE n.lf - b.lf END END AS load_factor_change,
       CASE WHEN isfinite(n.y) AND isfinite(b.y) THEN CASE WHEN abs(n.y - b.y) < 1e-9 THEN 0 ELSE n.y - b.y END END AS yield_change,
       coalesce(n.label <> b.label, false) AS class_moved
FROM p n LEFT JOIN p b ON b.dep = n.dep AND b.arr = n.arr AND b.m + INTERVAL 1 MONTH = n.m
