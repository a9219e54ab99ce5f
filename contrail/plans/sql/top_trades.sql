-- The ten dearest priced trades with an id; ties by id descending, then delivery.
WITH t AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_type(value, '$.data.id_str') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(value, '$.data.id_str') END AS id,
         CASE WHEN json_type(value, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(value, '$.data.price')::DOUBLE END AS price,
         value AS message
  FROM trade_messages
  WHERE json_valid(value) AND NOT regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]')
    AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'OBJECT')
SELECT row_number() OVER (ORDER BY price DESC, id DESC, kafka_partition, kafka_offset)::INTEGER AS rank,
       id, price, message
FROM t WHERE price IS NOT NULL AND id IS NOT NULL
ORDER BY price DESC, id DESC, kafka_partition, kafka_offset LIMIT 10
