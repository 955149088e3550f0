WITH RECURSIVE
{warehouse}
SELECT departure_date, coalesce(aircraft_code, '') AS aircraft_code, count(*)::BIGINT AS flights,
       sum(greatest(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure), 0)) / 3.6e9 AS block_hours, sum(ask)::DOUBLE AS total_ask
FROM enr GROUP BY 1, 2
