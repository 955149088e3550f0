WITH RECURSIVE
{warehouse}
SELECT departure_airport, arrival_airport, sum(ask)::DOUBLE AS total_ask, sum(boarded_count)::BIGINT AS total_passengers,
       sum(revenue)::DECIMAL(38,2) AS total_revenue, sum(rpk)::DOUBLE AS total_rpk
FROM mart GROUP BY 1, 2
