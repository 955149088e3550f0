WITH RECURSIVE
{warehouse},
r AS (SELECT aircraft_code, sum(ask)::DOUBLE AS total_ask, sum(boarded_count)::BIGINT AS total_passengers,
             coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue, sum(rpk)::DOUBLE AS total_rpk
      FROM mart GROUP BY aircraft_code)
SELECT aircraft_code, total_ask, total_passengers, total_revenue, total_rpk,
       CASE WHEN (total_rpk) <> 0 THEN (total_revenue)::DOUBLE / (total_rpk) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS yield, CASE WHEN (total_ask) <> 0 THEN (total_rpk)::DOUBLE / (total_ask) WHEN (total_rpk) > 0 THEN 'inf'::DOUBLE WHEN (total_rpk) < 0 THEN '-inf'::DOUBLE END AS load_factor,
       CASE WHEN (total_ask) <> 0 THEN (total_revenue)::DOUBLE / (total_ask) WHEN (total_revenue) > 0 THEN 'inf'::DOUBLE WHEN (total_revenue) < 0 THEN '-inf'::DOUBLE END AS rask
FROM r
