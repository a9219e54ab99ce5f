-- Largest destination count of each month.
SELECT month, max(flights)::BIGINT AS flights
FROM (SELECT month, destination_airport, count(*) AS flights FROM flights GROUP BY ALL)
GROUP BY month
