-- Row count of each list.
SELECT 'airlines' AS dimension, count(*)::BIGINT AS rows FROM airlines
UNION ALL
SELECT 'airports', count(*)::BIGINT FROM airports
