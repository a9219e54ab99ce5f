-- One busiest destination per month from raw lines, smallest code on ties, named.
WITH s AS (SELECT string_split(line, ',') AS p FROM flight_lines),
k AS (SELECT CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS month,
             p[9] AS code
      FROM s WHERE p[1] IS DISTINCT FROM 'YEAR' AND p[9] IS NOT NULL),
a AS (SELECT month, code, count(*)::BIGINT AS flights,
             row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, code) AS rn
      FROM k WHERE month IS NOT NULL GROUP BY month, code),
ap AS (SELECT iata_code AS code, max(airport) AS name FROM airports GROUP BY iata_code)
SELECT a.month, a.code AS airport_code, coalesce(ap.name, 'Unknown') AS airport_name, a.flights
FROM a LEFT JOIN ap ON ap.code = a.code
WHERE a.rn = 1
