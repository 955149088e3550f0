WITH f AS (SELECT DISTINCT * FROM flights WHERE scheduled_arrival > scheduled_departure),
p AS (
  SELECT a.departure_airport AS origin, b.arrival_airport AS destination, a.arrival_airport AS hub, count(*) AS n,
         min(epoch_us(b.scheduled_arrival) - epoch_us(a.scheduled_departure)) AS fastest
  FROM f a JOIN f b ON b.departure_airport = a.arrival_airport AND b.arrival_airport <> a.departure_airport
   AND b.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 45 MINUTE AND a.scheduled_arrival + INTERVAL 240 MINUTE
  GROUP BY 1, 2, 3),
top AS (SELECT origin, destination, hub FROM p QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY n DESC, hub) = 1)
SELECT origin, destination, sum(n) AS connections, count(*) AS hubs, any_value(top.hub) AS top_hub, min(fastest) / 3.6e9 AS fastest_hours,
       (SELECT count(*) FROM f WHERE f.departure_airport = p.origin AND f.arrival_airport = p.destination) AS direct_flights
FROM p JOIN top USING (origin, destination) GROUP BY origin, destination
