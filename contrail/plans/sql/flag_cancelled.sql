-- 0/1 cancellation flag per flight.
SELECT airline, origin_airport,
       CASE WHEN cancelled IS NULL OR cancelled IN ('', '0') THEN 0 ELSE 1 END::INTEGER AS cancelled_flag
FROM flights
