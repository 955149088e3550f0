WITH RECURSIVE
{warehouse}
SELECT departure_date, aircraft_code, sum(revenue)::DECIMAL(18,2) AS revenue FROM mart GROUP BY departure_date, aircraft_code
