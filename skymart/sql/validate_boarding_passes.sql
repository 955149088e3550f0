WITH r AS (SELECT *, count(*) AS c FROM boarding_passes GROUP BY ALL),
cf AS (SELECT flight_id, ticket_no, count(*) >= 2 AS conflict FROM r GROUP BY 1, 2),
k AS (
  SELECT r.c,
    NOT EXISTS (SELECT 1 FROM ticket_flights t WHERE t.flight_id = r.flight_id AND t.ticket_no = r.ticket_no) AS no_ticket,
    r.boarding_no IS NULL AS null_boarding_no, r.seat_no IS NULL AS null_seat, cf.conflict AS conflicting_segment
  FROM r JOIN cf ON cf.flight_id IS NOT DISTINCT FROM r.flight_id AND cf.ticket_no IS NOT DISTINCT FROM r.ticket_no)
SELECT 'no_ticket' AS "check", coalesce(sum(c) FILTER (WHERE no_ticket), 0)::BIGINT AS bad_rows FROM k
UNION ALL SELECT 'null_boarding_no', coalesce(sum(c) FILTER (WHERE null_boarding_no), 0)::BIGINT FROM k
UNION ALL SELECT 'null_seat', coalesce(sum(c) FILTER (WHERE null_seat), 0)::BIGINT FROM k
UNION ALL SELECT 'conflicting_segment', coalesce(sum(c) FILTER (WHERE conflicting_segment), 0)::BIGINT FROM k
UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0)::BIGINT FROM k
