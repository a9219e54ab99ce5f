-- The five highest distinct mean delays, each represented by its greatest code.
WITH m AS (SELECT airline AS airline_code, avg(d)::DOUBLE AS avg_delay
           FROM (SELECT airline, CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                                      THEN TRY_CAST(departure_delay AS INTEGER) END AS d FROM flights)
           WHERE d IS NOT NULL GROUP BY airline),
g AS (SELECT avg_delay, max(airline_code) AS airline_code FROM m GROUP BY avg_delay)
SELECT row_number() OVER (ORDER BY avg_delay DESC)::INTEGER AS rank, airline_code, avg_delay
FROM g ORDER BY avg_delay DESC LIMIT 5
