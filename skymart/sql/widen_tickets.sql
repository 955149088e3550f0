WITH RECURSIVE
{warehouse}
SELECT ticket_no, flight_id, flight_no, fare_conditions, amount, scheduled_departure, scheduled_arrival, departure_airport,
       arrival_airport, aircraft_code, departure_date, distance_km, ask::DOUBLE AS ask,
       (year(departure_date) * 100 + month(departure_date))::INTEGER AS departure_month
FROM tw
