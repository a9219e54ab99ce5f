-- Mean integer-text delay per month and airline, ranked within the month.
WITH m AS (
  SELECT month, airline AS airline_code, avg(d)::DOUBLE AS avg_delay
  FROM (SELECT month, airline,
               CASE WHEN regexp_full_match(departure_delay, '[+-]?[0-9]+')
                    THEN TRY_CAST(departure_delay AS INTEGER) END AS d
        FROM flights)
  WHERE d IS NOT NULL
  GROUP BY ALL)
SELECT month,
       row_number() OVER (PARTITION BY month
                          ORDER BY avg_delay DESC, airline_code ASC NULLS LAST)::INTEGER AS rank,
       airline_code, coalesce(n.name, 'Unknown') AS airline_name, avg_delay
FROM m
LEFT JOIN (SELECT iata_code, max(airline) AS name FROM airlines GROUP BY iata_code) n
  ON m.airline_code = n.iata_code
