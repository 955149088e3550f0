WITH n AS (
  SELECT flight_id, lower(trim(status)) AS kind, min(updated_at) AS first_notice
  FROM flight_statuses WHERE lower(trim(status)) IN ('delayed', 'cancelled') GROUP BY 1, 2),
f AS (SELECT flight_id, min(scheduled_departure) AS departs FROM flights GROUP BY 1),
t AS (SELECT flight_id, count(DISTINCT ticket_no) AS tickets FROM ticket_flights GROUP BY 1)
SELECT n.flight_id, kind, first_notice, (epoch_us(departs) - epoch_us(first_notice)) / 3.6e9 AS notice_hours, coalesce(tickets, 0) AS tickets
FROM n JOIN f USING (flight_id) LEFT JOIN t USING (flight_id)
