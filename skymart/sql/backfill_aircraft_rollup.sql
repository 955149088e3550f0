WITH RECURSIVE
{warehouse}
SELECT departure_date, aircraft_code, sum(ask)::DOUBLE AS ask, sum(revenue)::DECIMAL(18,2) AS revenue,
       sum(boarded_count)::BIGINT AS boarded_count, sum(rpk)::DOUBLE AS rpk
FROM mart GROUP BY departure_date, aircraft_code
