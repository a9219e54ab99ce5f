-- Every tied busiest destination per month, named; a null destination shown as 'Unknown'.
WITH a AS (SELECT month, destination_airport AS code, count(*)::BIGINT AS flights,
                  max(count(*)) OVER (PARTITION BY month) AS peak
           FROM flights GROUP BY month, destination_airport),
ap AS (SELECT iata_code AS code, max(airport) AS name FROM airports GROUP BY iata_code)
SELECT a.month, coalesce(a.code, 'Unknown') AS airport_code, coalesce(ap.name, 'Unknown') AS airport_name, a.flights
FROM a LEFT JOIN ap ON ap.code = a.code
WHERE a.flights = a.peak
