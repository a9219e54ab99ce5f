-- Flights of listed carriers with the carrier name.
WITH lk AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code)
SELECT f.airline, lk.name AS airline_name, f.departure_delay
FROM flights f JOIN lk ON lk.code = f.airline
