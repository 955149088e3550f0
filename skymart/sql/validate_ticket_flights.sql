WITH r AS (SELECT *, count(*) AS c FROM ticket_flights GROUP BY ALL),
cf AS (SELECT flight_id, ticket_no, count(*) >= 2 AS conflict FROM r GROUP BY 1, 2),
k AS (
  SELECT r.c,
    r.flight_id NOT IN (SELECT flight_id FROM flights) OR r.flight_id IS NULL AS unknown_flight,
    r.amount IS NULL AS null_amount, r.flight_no IS NULL AS null_flight_no, cf.conflict AS conflicting_segment
  FROM r JOIN cf ON cf.flight_id IS NOT DISTINCT FROM r.flight_id AND cf.ticket_no IS NOT DISTINCT FROM r.ticket_no)
SELECT 'unknown_flight' AS "check", coalesce(sum(c) FILTER (WHERE unknown_flight), 0)::BIGINT AS bad_rows FROM k
UNION ALL SELECT 'null_amount', coalesce(sum(c) FILTER (WHERE null_amount), 0)::BIGINT FROM k
UNION ALL SELECT 'null_flight_no', coalesce(sum(c) FILTER (WHERE null_flight_no), 0)::BIGINT FROM k
UNION ALL SELECT 'conflicting_segment', coalesce(sum(c) FILTER (WHERE conflicting_segment), 0)::BIGINT FROM k
UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0)::BIGINT FROM k
