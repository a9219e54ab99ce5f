-- Cancelled flights per airline and reason as written, named.
SELECT f.airline AS airline_code, coalesce(n.name, 'Unknown') AS airline_name,
       f.cancellation_reason, count(*)::BIGINT AS cancelled
FROM flights f
LEFT JOIN (SELECT iata_code, max(airline) AS name FROM airlines GROUP BY iata_code) n
  ON f.airline = n.iata_code
WHERE f.cancelled IS NOT NULL AND f.cancelled NOT IN ('', '0')
GROUP BY ALL
