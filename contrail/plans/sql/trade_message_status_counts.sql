-- Messages per partition and status, with first and last broker time.
WITH v AS (
  SELECT kafka_partition, kafka_ts,
         CASE WHEN NOT json_valid(value)
                   OR regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]') THEN 'unparseable'
              WHEN json_type(value) <> 'OBJECT' OR coalesce(json_type(value, '$.data'), '') <> 'OBJECT'
                   OR json_type(value, '$.data.price') IS NULL OR json_type(value, '$.data.id_str') IS NULL
                   THEN 'missing_field'
              WHEN json_type(value, '$.data.price') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   OR json_type(value, '$.data.id_str') <> 'VARCHAR' THEN 'bad_type'
              ELSE 'ok' END AS status
  FROM trade_messages)
SELECT kafka_partition, status, count(*)::BIGINT AS messages, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM v GROUP BY kafka_partition, status
