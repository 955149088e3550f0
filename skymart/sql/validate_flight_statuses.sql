WITH r AS (SELECT *, count(*) AS c FROM flight_statuses GROUP BY ALL),
k AS (
  SELECT c,
    flight_id NOT IN (SELECT flight_id FROM flights) OR flight_id IS NULL AS unknown_flight,
    coalesce(status NOT IN ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived', 'Cancelled'), true) AS noncanonical_status,
    (status = 'Arrived' AND (actual_departure IS NULL OR actual_arrival IS NULL)) AS arrived_without_times
  FROM r)
SELECT 'unknown_flight' AS "check", coalesce(sum(c) FILTER (WHERE unknown_flight), 0)::BIGINT AS bad_rows FROM k
UNION ALL SELECT 'noncanonical_status', coalesce(sum(c) FILTER (WHERE noncanonical_status), 0)::BIGINT FROM k
UNION ALL SELECT 'arrived_without_times', coalesce(sum(c) FILTER (WHERE arrived_without_times), 0)::BIGINT FROM k
UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0)::BIGINT FROM k
