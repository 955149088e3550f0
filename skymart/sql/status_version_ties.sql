SELECT s.flight_id, s.updated_at,
       count(DISTINCT (s.status, s.actual_departure, s.actual_arrival, s.scheduled_departure, s.flight_no))::BIGINT AS versions
FROM flight_statuses s
JOIN (SELECT flight_id, max(updated_at) AS updated_at FROM flight_statuses GROUP BY flight_id) m
  ON m.flight_id = s.flight_id AND m.updated_at = s.updated_at
GROUP BY s.flight_id, s.updated_at
HAVING count(DISTINCT (s.status, s.actual_departure, s.actual_arrival, s.scheduled_departure, s.flight_no)) >= 2
