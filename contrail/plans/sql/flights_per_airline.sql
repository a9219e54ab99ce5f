-- Flights per airline code, listed carriers without flights as 0, unlisted codes kept.
WITH f AS (SELECT airline AS airline_code, count(*) AS n FROM flights GROUP BY airline),
codes AS (SELECT DISTINCT iata_code AS airline_code FROM airlines)
SELECT airline_code, sum(n)::BIGINT AS flights
FROM (SELECT airline_code, n FROM f UNION ALL SELECT airline_code, 0 FROM codes)
GROUP BY airline_code
