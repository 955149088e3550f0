SELECT flight_id, flight_no, scheduled_departure, status, actual_departure, actual_arrival, updated_at,
       CAST(scheduled_departure AS DATE) AS departure_date
FROM flight_statuses
