WITH
f AS (SELECT DISTINCT flight_id, scheduled_departure AS d, scheduled_arrival AS a, departure_airport AS o, arrival_airport AS t FROM flights),
seg AS (
  SELECT k.ticket_no, f.*, k.money
  FROM (SELECT ticket_no, flight_id, sum(amount) AS money FROM (SELECT DISTINCT * FROM ticket_flights) GROUP BY 1, 2) k
  JOIN f ON f.flight_id = k.flight_id),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticket_no ORDER BY d, flight_id) AS n FROM seg),
linked AS (
  SELECT x.*, (p.t = x.o AND x.d >= p.a AND x.d <= p.a + INTERVAL 24 HOUR AND x.t <> p.o) IS TRUE AS goes_on
  FROM numbered x LEFT JOIN numbered p ON p.ticket_no = x.ticket_no AND p.n = x.n - 1),
trips AS (SELECT *, sum((NOT goes_on)::INTEGER) OVER (PARTITION BY ticket_no ORDER BY n) AS trip FROM linked),
j AS (SELECT ticket_no, trip, arg_min(o, n) AS origin, arg_max(t, n) AS destination, count(*) AS legs, sum(money) AS money FROM trips GROUP BY 1, 2)
SELECT origin, destination, count(*)::BIGINT AS journeys, count(*) FILTER (legs > 1)::BIGINT AS connecting_journeys,
       coalesce(sum(money), 0)::DECIMAL(38,2) AS revenue
FROM j GROUP BY 1, 2
