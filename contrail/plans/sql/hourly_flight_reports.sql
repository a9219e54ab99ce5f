-- Rows written by one scheduled run: tied monthly leaders and cancellation rows.
WITH a AS (SELECT month, destination_airport AS code, count(*) AS flights,
                  max(count(*)) OVER (PARTITION BY month) AS peak
           FROM flights GROUP BY month, destination_airport),
r AS (SELECT DISTINCT airline, origin_airport FROM flights)
SELECT 'pop_airports' AS report, '20260304-120000' AS stamp,
       (SELECT count(*) FROM a WHERE flights = peak)::BIGINT AS rows
UNION ALL
SELECT 'canceled', '20260304-120000', (SELECT count(*) FROM r)::BIGINT
