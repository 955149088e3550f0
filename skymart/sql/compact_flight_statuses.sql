SELECT flight_no, departure_date, flight_id, status, actual_departure, updated_at
FROM (
  SELECT *, CAST(scheduled_departure AS DATE) AS departure_date,
         row_number() OVER (PARTITION BY flight_no, CAST(scheduled_departure AS DATE)
                            ORDER BY updated_at DESC, status DESC NULLS LAST, actual_departure DESC NULLS LAST,
                                     actual_arrival DESC NULLS LAST, flight_id DESC, scheduled_departure DESC) AS rn
  FROM flight_statuses)
WHERE rn = 1
