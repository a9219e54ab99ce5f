-- Flights per calendar month and destination code.
SELECT month, destination_airport AS airport_code, count(*)::BIGINT AS flights
FROM flights
GROUP BY month, destination_airport
