-- Five airlines with the highest mean delay, ties by code (null last), named.
WITH m AS (SELECT airline AS airline_code, avg(d)::DOUBLE AS avg_delay
           FROM (SELECT airline, CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                                      THEN TRY_CAST(departure_delay AS INTEGER) END AS d FROM flights)
           WHERE d IS NOT NULL GROUP BY airline),
lk AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code),
t AS (SELECT * FROM m ORDER BY avg_delay DESC, airline_code ASC NULLS LAST LIMIT 5)
SELECT t.airline_code, coalesce(lk.name, 'Unknown') AS airline_name, t.avg_delay
FROM t LEFT JOIN lk ON lk.code = t.airline_code
