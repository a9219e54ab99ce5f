-- Cancelled and total flights per airline and origin; cancelled unless null, '' or '0'.
SELECT airline AS airline_code, origin_airport AS airport_code,
       sum(CASE WHEN cancelled IS NULL OR cancelled IN ('', '0') THEN 0 ELSE 1 END)::BIGINT AS cancelled,
       count(*)::BIGINT AS total,
       (sum(CASE WHEN cancelled IS NULL OR cancelled IN ('', '0') THEN 0 ELSE 1 END) / count(*))::DOUBLE AS cancel_rate
FROM flights
GROUP BY airline, origin_airport
