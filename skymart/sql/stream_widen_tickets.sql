WITH RECURSIVE
{warehouse}
SELECT ticket_no, flight_id, flight_no, amount, departure_date, departure_airport, arrival_airport, aircraft_code, distance_km FROM tw
