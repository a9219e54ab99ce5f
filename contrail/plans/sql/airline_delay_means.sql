-- Mean delay per field-4 code of raw lines whose field 11 is integer text, named or 'null'.
WITH s AS (SELECT string_split(line, ',') AS p FROM flight_lines),
k AS (SELECT p[5] AS code, CASE WHEN regexp_full_match(p[12], '[+-]?[0-9]+') THEN TRY_CAST(p[12] AS INTEGER) END AS d
      FROM s WHERE p[1] IS DISTINCT FROM 'YEAR'),
m AS (SELECT code AS airline_code, avg(d)::DOUBLE AS avg_delay FROM k WHERE d IS NOT NULL GROUP BY code),
lk AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code)
SELECT m.airline_code, coalesce(lk.name, 'null') AS airline_name, m.avg_delay
FROM m LEFT JOIN lk ON lk.code = m.airline_code
