-- Every destination reaching its month's largest count.
SELECT month, airport_code, flights
FROM (SELECT month, destination_airport AS airport_code, count(*)::BIGINT AS flights,
             max(count(*)) OVER (PARTITION BY month) AS peak
      FROM flights GROUP BY month, destination_airport)
WHERE flights = peak
