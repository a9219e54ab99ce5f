-- Named cancellation shares per airline and origin airport.
WITH r AS (SELECT airline AS airline_code, origin_airport AS airport_code,
                  (sum(CASE WHEN cancelled IS NULL OR cancelled IN ('', '0') THEN 0 ELSE 1 END) / count(*))::DOUBLE AS cancel_rate
           FROM flights GROUP BY airline, origin_airport),
al AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code),
ap AS (SELECT iata_code AS code, max(airport) AS name FROM airports GROUP BY iata_code)
SELECT coalesce(r.airline_code, 'Unknown') AS airline_code, coalesce(al.name, 'Unknown') AS airline_name,
       coalesce(r.airport_code, 'Unknown') AS airport_code, coalesce(ap.name, 'Unknown') AS airport_name,
       r.cancel_rate
FROM r LEFT JOIN al ON al.code = r.airline_code LEFT JOIN ap ON ap.code = r.airport_code
