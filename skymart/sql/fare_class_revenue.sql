WITH RECURSIVE
{warehouse}
SELECT departure_airport, arrival_airport, fare_conditions, count(*)::BIGINT AS segments,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue, avg(amount::DOUBLE) AS avg_amount
FROM tw GROUP BY 1, 2, 3
