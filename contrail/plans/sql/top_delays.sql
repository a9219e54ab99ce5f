-- The five highest mean delays, ties by code ascending (null last).
WITH m AS (SELECT airline AS airline_code, avg(d)::DOUBLE AS avg_delay
           FROM (SELECT airline, CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                                      THEN TRY_CAST(departure_delay AS INTEGER) END AS d FROM flights)
           WHERE d IS NOT NULL GROUP BY airline)
SELECT row_number() OVER (ORDER BY avg_delay DESC, airline_code ASC NULLS LAST)::INTEGER AS rank,
       airline_code, avg_delay
FROM m ORDER BY avg_delay DESC, airline_code ASC NULLS LAST LIMIT 5
