-- Distances, enriched flights (enr), wide tickets (tw), wide passes (pw) and the mart, from the source tables.
pairs AS (SELECT DISTINCT departure_airport, arrival_airport FROM flights),
pts AS (
  SELECT p.departure_airport, p.arrival_airport,
         coalesce(a1.longitude, 0)::DOUBLE AS lon1, coalesce(a1.latitude, 0)::DOUBLE AS lat1,
         coalesce(a2.longitude, 0)::DOUBLE AS lon2, coalesce(a2.latitude, 0)::DOUBLE AS lat2
  FROM pairs p
  LEFT JOIN airports a1 ON a1.airport_code = p.departure_airport
  LEFT JOIN airports a2 ON a2.airport_code = p.arrival_airport),
base AS (
  SELECT departure_airport, arrival_airport,
         atan2(sin(radians(lon2) - radians(lon1)), cos(radians(lon2) - radians(lon1))) AS L,
         atan((1 - 1/298.257223563) * tan(radians(lat1))) AS u1,
         atan((1 - 1/298.257223563) * tan(radians(lat2))) AS u2
  FROM pts),
it AS (
  SELECT departure_airport, arrival_airport, L, sin(u1) AS su1, cos(u1) AS cu1, sin(u2) AS su2, cos(u2) AS cu2, L AS lam, 0 AS n
  FROM base
  UNION ALL
  SELECT departure_airport, arrival_airport, L, su1, cu1, su2, cu2,
         L + (1 - c) * (1/298.257223563) * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm))),
         n + 1
  FROM (SELECT *, (1/298.257223563) / 16 * c2a * (4 + (1/298.257223563) * (4 - 3 * c2a)) AS c FROM (
        SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM (
        SELECT *, 1 - sa * sa AS c2a FROM (
        SELECT *, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa, atan2(ss, cs) AS sig FROM (
        SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
                  su1 * su2 + cu1 * cu2 * cos(lam) AS cs
        FROM it WHERE n < 40))))) t),
fin AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM (
  SELECT *, 1 - sa * sa AS c2a FROM (
  SELECT *, CASE WHEN ss = 0 THEN 0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa, atan2(ss, cs) AS sig FROM (
  SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
            su1 * su2 + cu1 * cu2 * cos(lam) AS cs
  FROM it WHERE n = 40)))),
geo AS (
  SELECT departure_airport, arrival_airport,
         CASE WHEN ss = 0 THEN 0.0 ELSE
           6356752.314245179 * (1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))))
           * (sig - bb * ss * (c2sm + bb / 4 * (cs * (-1 + 2 * c2sm * c2sm) - bb / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm))))
         END / 1000.0 AS distance_km
  FROM (SELECT *, usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS bb FROM (
        SELECT *, c2a * (6378137.0 * 6378137.0 - 6356752.314245179 * 6356752.314245179) / (6356752.314245179 * 6356752.314245179) AS usq FROM fin))),
f AS (SELECT DISTINCT * FROM flights),
enr AS (
  SELECT f.*, CAST(f.scheduled_departure AS DATE) AS departure_date, g.distance_km,
         coalesce(ac.capacity, 0) * g.distance_km AS ask
  FROM f
  LEFT JOIN geo g ON g.departure_airport = f.departure_airport AND g.arrival_airport = f.arrival_airport
  LEFT JOIN aircrafts ac ON ac.aircraft_code = f.aircraft_code),
tw AS (
  SELECT t.ticket_no, t.flight_id, t.flight_no, t.fare_conditions, t.amount,
         CASE WHEN e.flight_id IS NULL THEN DATE '1970-01-01' ELSE e.departure_date END AS departure_date,
         CASE WHEN e.flight_id IS NULL THEN '' ELSE e.departure_airport END AS departure_airport,
         CASE WHEN e.flight_id IS NULL THEN '' ELSE e.arrival_airport END AS arrival_airport,
         CASE WHEN e.flight_id IS NULL THEN '' ELSE e.aircraft_code END AS aircraft_code,
         CASE WHEN e.flight_id IS NULL THEN 0.0 ELSE e.distance_km END AS distance_km,
         CASE WHEN e.flight_id IS NULL THEN TIMESTAMP '1970-01-01 00:00:00' ELSE e.scheduled_departure END AS scheduled_departure,
         CASE WHEN e.flight_id IS NULL THEN TIMESTAMP '1970-01-01 00:00:00' ELSE e.scheduled_arrival END AS scheduled_arrival,
         CASE WHEN e.flight_id IS NULL THEN 0.0 ELSE e.ask END AS ask
  FROM (SELECT DISTINCT * FROM ticket_flights) t
  LEFT JOIN enr e ON e.flight_id = t.flight_id),
seg AS (SELECT DISTINCT flight_id, ticket_no FROM ticket_flights),
pw AS (
  SELECT p.ticket_no, p.flight_id, p.flight_no, p.boarding_no, p.seat_no,
         (s.flight_id IS NOT NULL AND e.flight_id IS NOT NULL) AS hit,
         CASE WHEN s.flight_id IS NOT NULL AND e.flight_id IS NOT NULL THEN e.departure_date ELSE DATE '1970-01-01' END AS departure_date,
         CASE WHEN s.flight_id IS NOT NULL AND e.flight_id IS NOT NULL THEN e.departure_airport ELSE '' END AS departure_airport,
         CASE WHEN s.flight_id IS NOT NULL AND e.flight_id IS NOT NULL THEN e.arrival_airport ELSE '' END AS arrival_airport,
         CASE WHEN s.flight_id IS NOT NULL AND e.flight_id IS NOT NULL THEN e.aircraft_code ELSE '' END AS aircraft_code,
         CASE WHEN s.flight_id IS NOT NULL AND e.flight_id IS NOT NULL THEN e.distance_km ELSE 0.0 END AS distance_km
  FROM (SELECT DISTINCT * FROM boarding_passes) p
  LEFT JOIN seg s ON s.flight_id = p.flight_id AND s.ticket_no = p.ticket_no
  LEFT JOIN enr e ON e.flight_id = p.flight_id),
deltas AS (
  SELECT departure_date, coalesce(departure_airport, '') AS departure_airport, coalesce(arrival_airport, '') AS arrival_airport,
         coalesce(aircraft_code, '') AS aircraft_code, coalesce(flight_no, '') AS flight_no,
         ask::DOUBLE AS ask, 0::DECIMAL(18,2) AS revenue, 0::BIGINT AS boarded_count, 0.0::DOUBLE AS rpk
  FROM enr
  UNION ALL
  SELECT departure_date, coalesce(departure_airport, ''), coalesce(arrival_airport, ''), coalesce(aircraft_code, ''),
         coalesce(flight_no, ''), 0.0, amount::DECIMAL(18,2), 0, 0.0
  FROM tw
  UNION ALL
  SELECT departure_date, coalesce(departure_airport, ''), coalesce(arrival_airport, ''), coalesce(aircraft_code, ''),
         coalesce(flight_no, ''), 0.0, 0::DECIMAL(18,2), CASE WHEN boarding_no IS NOT NULL THEN 1 ELSE 0 END, distance_km
  FROM pw),
summed AS (
  SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
         sum(ask)::DOUBLE AS ask, coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue,
         sum(boarded_count)::BIGINT AS boarded_count, sum(rpk)::DOUBLE AS rpk
  FROM deltas GROUP BY departure_date, departure_airport, arrival_airport, aircraft_code, flight_no),
mart AS (SELECT * FROM summed WHERE NOT (ask = 0 AND revenue = 0 AND boarded_count = 0 AND rpk = 0))
