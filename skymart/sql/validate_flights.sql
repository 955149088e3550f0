WITH r AS (SELECT *, count(*) AS c FROM flights GROUP BY ALL),
k AS (
  SELECT c,
    (flight_id IS NULL OR flight_no IS NULL) AS null_key,
    (departure_airport NOT IN (SELECT airport_code FROM airports) OR arrival_airport NOT IN (SELECT airport_code FROM airports)
     OR departure_airport IS NULL OR arrival_airport IS NULL) AS unknown_airport,
    (aircraft_code IS NULL OR aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts)) AS unknown_aircraft,
    coalesce(scheduled_arrival <= scheduled_departure, false) AS arrival_not_after_departure
  FROM r)
SELECT 'null_key' AS "check", coalesce(sum(c) FILTER (WHERE null_key), 0)::BIGINT AS bad_rows FROM k
UNION ALL SELECT 'unknown_airport', coalesce(sum(c) FILTER (WHERE unknown_airport), 0)::BIGINT FROM k
UNION ALL SELECT 'unknown_aircraft', coalesce(sum(c) FILTER (WHERE unknown_aircraft), 0)::BIGINT FROM k
UNION ALL SELECT 'arrival_not_after_departure', coalesce(sum(c) FILTER (WHERE arrival_not_after_departure), 0)::BIGINT FROM k
UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0)::BIGINT FROM k
