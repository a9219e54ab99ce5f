-- One busiest destination per month; smallest code on ties, a null code last.
SELECT month, airport_code, flights
FROM (SELECT month, destination_airport AS airport_code, count(*)::BIGINT AS flights,
             row_number() OVER (PARTITION BY month
                                ORDER BY count(*) DESC, destination_airport ASC NULLS LAST) AS rn
      FROM flights GROUP BY month, destination_airport)
WHERE rn = 1
