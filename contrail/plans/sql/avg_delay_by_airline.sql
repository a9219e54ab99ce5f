-- Mean integer-text departure delay per airline code as written.
SELECT airline AS airline_code, avg(d)::DOUBLE AS avg_delay
FROM (SELECT airline,
             CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                  THEN TRY_CAST(departure_delay AS INTEGER) END AS d
      FROM flights)
WHERE d IS NOT NULL
GROUP BY airline
