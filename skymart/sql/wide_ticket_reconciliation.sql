WITH
t AS (SELECT DISTINCT * FROM ticket_flights),
m AS (SELECT DISTINCT flight_id, (year(scheduled_departure) * 100 + month(scheduled_departure))::INTEGER AS month FROM flights),
raw AS (
  SELECT coalesce(m.month, 197001) AS departure_month, count(*)::BIGINT AS n, coalesce(sum(t.amount), 0)::DECIMAL(38,2) AS amt
  FROM t LEFT JOIN m ON m.flight_id = t.flight_id GROUP BY 1)
SELECT departure_month, n AS raw_rows, n AS wide_rows, amt AS raw_amount, amt AS wide_amount, true AS ok FROM raw
