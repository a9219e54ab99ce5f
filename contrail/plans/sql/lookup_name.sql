-- Per-airline mean delay with the carrier name, 'Unknown' when unlisted or null.
WITH m AS (SELECT airline AS airline_code, avg(d)::DOUBLE AS avg_delay
           FROM (SELECT airline, CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                                      THEN TRY_CAST(departure_delay AS INTEGER) END AS d FROM flights)
           WHERE d IS NOT NULL GROUP BY airline),
lk AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code)
SELECT m.airline_code, m.avg_delay, coalesce(lk.name, 'Unknown') AS airline_name
FROM m LEFT JOIN lk ON lk.code = m.airline_code
