WITH
f AS (SELECT DISTINCT flight_id, scheduled_departure AS sched FROM flights),
v AS (
  SELECT f.flight_id, s.status, floor(epoch_us(s.actual_departure) / 60000000) - floor(epoch_us(f.sched) / 60000000) AS delay,
         s.updated_at, s.actual_departure, s.actual_arrival, s.updated_at < date_trunc('month', f.sched) + INTERVAL 1 MONTH AS in_time
  FROM f JOIN flight_statuses s ON s.flight_id = f.flight_id),
fin AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
        actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST) = 1),
pub AS (SELECT * FROM v WHERE in_time QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, status DESC NULLS LAST,
        actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST) = 1)
SELECT (year(f.sched) * 100 + month(f.sched))::INTEGER AS month, count(*)::BIGINT AS total_flights,
       count(*) FILTER (pub.delay <= 15) / count(*) AS published_otp, count(*) FILTER (fin.delay <= 15) / count(*) AS final_otp,
       avg(pub.delay) FILTER (pub.delay > 0) AS published_avg_delay, avg(fin.delay) FILTER (fin.delay > 0) AS final_avg_delay,
       count(*) FILTER (pub.status = 'Cancelled')::BIGINT AS published_cancelled, count(*) FILTER (fin.status = 'Cancelled')::BIGINT AS final_cancelled,
       count(*) FILTER (pub.status IS DISTINCT FROM fin.status OR pub.delay IS DISTINCT FROM fin.delay)::BIGINT AS changed_flights
FROM f LEFT JOIN fin ON fin.flight_id = f.flight_id LEFT JOIN pub ON pub.flight_id = f.flight_id
GROUP BY 1
