-- Flights whose departure delay is integer text, as (airline, delay).
SELECT airline, d AS departure_delay
FROM (SELECT airline,
             CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                  THEN TRY_CAST(departure_delay AS INTEGER) END AS d
      FROM flights)
WHERE d IS NOT NULL
