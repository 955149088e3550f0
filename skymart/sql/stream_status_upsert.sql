SELECT flight_id, flight_no, scheduled_departure, status, actual_departure, actual_arrival, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
             actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, scheduled_departure DESC, flight_no DESC) AS rn
  FROM flight_statuses)
WHERE rn = 1
