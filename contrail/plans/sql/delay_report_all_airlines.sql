-- Every airline's mean delay, named, ranked highest first.
WITH m AS (SELECT airline AS airline_code, avg(d)::DOUBLE AS avg_delay
           FROM (SELECT airline, CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                                      THEN TRY_CAST(departure_delay AS INTEGER) END AS d FROM flights)
           WHERE d IS NOT NULL GROUP BY airline),
lk AS (SELECT iata_code AS code, max(airline) AS name FROM airlines GROUP BY iata_code)
SELECT row_number() OVER (ORDER BY m.avg_delay DESC, m.airline_code ASC NULLS LAST)::INTEGER AS rank,
       m.airline_code, coalesce(lk.name, 'Unknown') AS airline_name, m.avg_delay
FROM m LEFT JOIN lk ON lk.code = m.airline_code
