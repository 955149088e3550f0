WITH RECURSIVE
{warehouse},
m AS (
  SELECT date_trunc('month', departure_date)::DATE AS m, departure_airport AS d, sum(ask) AS a, sum(rpk) AS k, sum(revenue) AS v
  FROM mart WHERE departure_date <> DATE '1970-01-01' GROUP BY 1, 2),
months AS (SELECT DISTINCT m FROM m),
grid AS (SELECT m, d FROM months, (SELECT DISTINCT d FROM m) WHERE (m - INTERVAL 1 MONTH)::DATE IN (SELECT m FROM months)),
p AS (
  SELECT g.m, g.d, coalesce(n.a, 0) AS a1, coalesce(n.k, 0) AS k1, coalesce(n.v, 0) AS v1, coalesce(b.a, 0) AS a0, coalesce(b.k, 0) AS k0, coalesce(b.v, 0) AS v0
  FROM grid g LEFT JOIN m n ON n.m = g.m AND n.d = g.d LEFT JOIN m b ON b.m = (g.m - INTERVAL 1 MONTH)::DATE AND b.d = g.d
  WHERE n.d IS NOT NULL OR b.d IS NOT NULL),
e AS (
  SELECT *, a1 <> 0 AND a0 <> 0 AND k1 <> 0 AND k0 <> 0 AS split, (a1 - a0) * v0::DOUBLE / a0 AS c,
         a1 * (k1 / a1 - k0 / a0) * (v0::DOUBLE / k0) AS l, k1 * (v1::DOUBLE / k1 - v0::DOUBLE / k0) AS y FROM p)
SELECT (year(m) * 100 + month(m))::INTEGER AS month, d AS departure_airport, v1 AS revenue, v0 AS previous_revenue,
       CASE WHEN split AND abs(c) >= 0.01 THEN c ELSE 0 END AS capacity_effect, CASE WHEN split AND abs(l) >= 0.01 THEN l ELSE 0 END AS load_effect,
       CASE WHEN split AND abs(y) >= 0.01 THEN y ELSE 0 END AS price_effect,
       CASE WHEN NOT split AND abs(v1 - v0) >= 0.01 THEN (v1 - v0)::DOUBLE ELSE 0 END AS other_effect
FROM e
