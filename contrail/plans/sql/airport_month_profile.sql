-- Zero-filled 12-month arrival vector per listed airport code.
WITH codes AS (SELECT DISTINCT iata_code AS airport_code FROM airports WHERE iata_code IS NOT NULL),
arr AS (SELECT destination_airport AS code, month AS m, count(*) AS n
        FROM flights WHERE month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT codes.airport_code,
       [coalesce(sum(n) FILTER (WHERE m = 1), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 2), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 3), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 4), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 5), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 6), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 7), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 8), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 9), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 10), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 11), 0)::BIGINT,
        coalesce(sum(n) FILTER (WHERE m = 12), 0)::BIGINT] AS counts
FROM codes LEFT JOIN arr ON arr.code = codes.airport_code
GROUP BY codes.airport_code
