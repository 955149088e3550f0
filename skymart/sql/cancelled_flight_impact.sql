WITH RECURSIVE
{warehouse},
s AS (SELECT flight_id, status FROM flight_statuses QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC,
      status DESC NULLS LAST, actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST) = 1),
sold AS (SELECT flight_id, count(*) AS n, coalesce(sum(amount), 0) AS money FROM tw GROUP BY 1),
r AS (
  SELECT (year(e.scheduled_departure) * 100 + month(e.scheduled_departure))::INTEGER AS month, e.departure_airport, e.arrival_airport,
         count(*) FILTER (s.status = 'Cancelled')::BIGINT AS cancelled_flights,
         sum(e.ask) FILTER (s.status = 'Cancelled')::DOUBLE AS cancelled_ask,
         coalesce(sum(sold.n) FILTER (s.status = 'Cancelled'), 0)::BIGINT AS cancelled_segments,
         coalesce(sum(sold.money) FILTER (s.status = 'Cancelled'), 0)::DECIMAL(38,2) AS cancelled_revenue,
         coalesce(sum(sold.money), 0)::DECIMAL(38,2) AS total_revenue
  FROM enr e LEFT JOIN s ON s.flight_id = e.flight_id LEFT JOIN sold ON sold.flight_id = e.flight_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN total_revenue <> 0 THEN cancelled_revenue::DOUBLE / total_revenue::DOUBLE END AS revenue_share
FROM r WHERE cancelled_flights > 0
