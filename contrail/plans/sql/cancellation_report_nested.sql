-- Named cancellation shares per airline and origin from raw lines.
WITH s AS (SELECT string_split(line, ',') AS p FROM flight_lines),
k AS (SELECT p[5] AS airline_code, p[8] AS airport_code,
             CASE WHEN p[25] IN ('', '0') THEN 0 ELSE 1 END AS c
      FROM s WHERE p[1] IS DISTINCT FROM 'YEAR' AND p[25] IS NOT NULL),
r AS (SELECT airline_code, airport_code, (sum(c) / count(*))::DOUBLE AS cancel_rate FROM k GROUP BY ALL),
al AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code),
ap AS (SELECT iata_code AS code, max(airport) AS name FROM airports GROUP BY iata_code)
SELECT r.airline_code, coalesce(al.name, 'Unknown') AS airline_name,
       r.airport_code, coalesce(ap.name, 'Unknown') AS airport_name, r.cancel_rate
FROM r LEFT JOIN al ON al.code = r.airline_code LEFT JOIN ap ON ap.code = r.airport_code
