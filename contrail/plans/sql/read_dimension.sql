-- Code-to-name lookups, one row per code, the greatest name winning.
SELECT 'airlines' AS dimension, iata_code AS code, max(airline) AS name
FROM airlines WHERE iata_code IS NOT NULL GROUP BY iata_code
UNION ALL
SELECT 'airports', iata_code, max(airport)
FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code
