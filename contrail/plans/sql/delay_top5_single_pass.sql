-- Five highest distinct line means, listed in ascending order of mean.
WITH s AS (SELECT string_split(line, ',') AS p FROM flight_lines),
k AS (SELECT p[5] AS code, CASE WHEN regexp_full_match(p[12], '[+-]?[0-9]+') THEN TRY_CAST(p[12] AS INTEGER) END AS d FROM s),
m AS (SELECT code AS airline_code, avg(d)::DOUBLE AS avg_delay FROM k WHERE d IS NOT NULL GROUP BY code),
g AS (SELECT avg_delay, max(airline_code) AS airline_code FROM m GROUP BY avg_delay ORDER BY avg_delay DESC LIMIT 5),
lk AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code)
SELECT row_number() OVER (ORDER BY g.avg_delay ASC)::INTEGER AS position,
       g.airline_code, coalesce(lk.name, 'null') AS airline_name, g.avg_delay
FROM g LEFT JOIN lk ON lk.code = g.airline_code
