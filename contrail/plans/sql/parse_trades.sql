-- Typed trades from strict-JSON messages holding an object data.
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(value, '$.data.id_str') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(value, '$.data.id_str') END AS id,
       CASE WHEN json_type(value, '$.data.datetime') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(value, '$.data.datetime'), '[+-]?[0-9]+')
            THEN make_timestamp(TRY_CAST(json_extract_string(value, '$.data.datetime') AS BIGINT) * 1000000) END AS event_time,
       CASE WHEN json_type(value, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(value, '$.data.price')::DOUBLE END AS price,
       CASE WHEN json_type(value, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(value, '$.data.amount')::DOUBLE END AS amount,
       CASE WHEN json_type(value, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND json_type(value, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(value, '$.data.amount')::DOUBLE * json_extract_string(value, '$.data.price')::DOUBLE END AS sales,
       value AS message
FROM trade_messages
WHERE json_valid(value) AND NOT regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]')
  AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'OBJECT'
