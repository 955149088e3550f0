WITH RECURSIVE
{warehouse}
SELECT departure_date, sum(ask)::DOUBLE AS total_ask, sum(boarded_count)::BIGINT AS total_passengers, sum(rpk)::DOUBLE AS total_rpk,
       coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue, CASE WHEN (sum(ask)) <> 0 THEN (sum(rpk))::DOUBLE / (sum(ask)) WHEN (sum(rpk)) > 0 THEN 'inf'::DOUBLE WHEN (sum(rpk)) < 0 THEN '-inf'::DOUBLE END AS load_factor
FROM mart GROUP BY departure_date
