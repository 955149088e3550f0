WITH RECURSIVE
{warehouse},
m AS (
  SELECT (year(departure_date) * 100 + month(departure_date))::INTEGER AS month, count(*)::BIGINT AS mart_keys, sum(ask) AS total_ask,
         sum(boarded_count)::BIGINT AS total_passengers, sum(revenue)::DECIMAL(38,2) AS total_revenue, sum(rpk) AS total_rpk
  FROM mart GROUP BY 1)
SELECT *, CASE WHEN total_rpk <> 0 THEN (total_revenue)::DOUBLE / total_rpk WHEN total_revenue > 0 THEN 'inf'::DOUBLE WHEN total_revenue < 0 THEN '-inf'::DOUBLE END AS yield,
       CASE WHEN total_ask <> 0 THEN (total_rpk)::DOUBLE / total_ask WHEN total_rpk > 0 THEN 'inf'::DOUBLE WHEN total_rpk < 0 THEN '-inf'::DOUBLE END AS load_factor,
       CASE WHEN total_ask <> 0 THEN (total_revenue)::DOUBLE / total_ask WHEN total_revenue > 0 THEN 'inf'::DOUBLE WHEN total_revenue < 0 THEN '-inf'::DOUBLE END AS rask
FROM m
