SELECT 'flights' AS table_name, sum(n)::BIGINT AS rows, sum(d)::BIGINT AS distinct_rows, (sum(n) - sum(d))::BIGINT AS exact_repeats,
       (count(*) FILTER (WHERE d >= 2))::BIGINT AS conflicting_keys
FROM (SELECT flight_id, sum(c) AS n, count(*) AS d FROM (SELECT *, count(*) AS c FROM flights GROUP BY ALL) GROUP BY flight_id)
UNION ALL
SELECT 'flight_statuses' AS table_name, sum(n)::BIGINT AS rows, sum(d)::BIGINT AS distinct_rows, (sum(n) - sum(d))::BIGINT AS exact_repeats,
       (count(*) FILTER (WHERE d >= 2))::BIGINT AS conflicting_keys
FROM (SELECT flight_id, updated_at, sum(c) AS n, count(*) AS d FROM (SELECT *, count(*) AS c FROM flight_statuses GROUP BY ALL) GROUP BY flight_id, updated_at)
UNION ALL
SELECT 'ticket_flights' AS table_name, sum(n)::BIGINT AS rows, sum(d)::BIGINT AS distinct_rows, (sum(n) - sum(d))::BIGINT AS exact_repeats,
       (count(*) FILTER (WHERE d >= 2))::BIGINT AS conflicting_keys
FROM (SELECT flight_id, ticket_no, sum(c) AS n, count(*) AS d FROM (SELECT *, count(*) AS c FROM ticket_flights GROUP BY ALL) GROUP BY flight_id, ticket_no)
UNION ALL
SELECT 'boarding_passes' AS table_name, sum(n)::BIGINT AS rows, sum(d)::BIGINT AS distinct_rows, (sum(n) - sum(d))::BIGINT AS exact_repeats,
       (count(*) FILTER (WHERE d >= 2))::BIGINT AS conflicting_keys
FROM (SELECT flight_id, ticket_no, sum(c) AS n, count(*) AS d FROM (SELECT *, count(*) AS c FROM boarding_passes GROUP BY ALL) GROUP BY flight_id, ticket_no)
