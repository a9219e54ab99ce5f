-- Executed amount and outcome of every order with a creation message.
WITH m AS (
  SELECT kafka_ts, kafka_partition, kafka_offset, json_extract_string(value, '$.data.id_str') AS order_id,
         json_extract_string(value, '$.event') AS event,
         CASE WHEN json_type(value, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(value, '$.data.amount')::DOUBLE END AS amount
  FROM trade_messages
  WHERE CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]')
             THEN json_type(value, '$.data.id_str') = 'VARCHAR' END),
o AS (
  SELECT order_id, amount AS ordered_amount FROM m WHERE event = 'order_created' AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
f AS (
  SELECT json_extract_string(value, '$.data.buy_order_id') AS buyer,
         json_extract_string(value, '$.data.sell_order_id') AS seller,
         json_extract_string(value, '$.data.price')::DOUBLE AS price,
         json_extract_string(value, '$.data.amount')::DOUBLE AS amount
  FROM fill_messages
  WHERE CASE WHEN json_valid(value) AND NOT regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]')
             THEN json_extract_string(value, '$.event') = 'trade'
              AND json_type(value, '$.data.id') IN ('UBIGINT', 'BIGINT')
              AND regexp_full_match(json_extract_string(value, '$.data.microtimestamp'), '[+-]?[0-9]+')
              AND json_type(value, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND json_type(value, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') END
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(value, '$.data.id')
                             ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
e AS (
  SELECT order_id, count(*) AS fills, sum(amount) AS executed, sum(amount * price) AS paid
  FROM (SELECT buyer AS order_id, amount, price FROM f
        UNION ALL SELECT seller, amount, price FROM f WHERE seller IS DISTINCT FROM buyer)
  GROUP BY order_id)
SELECT o.order_id, ordered_amount, coalesce(fills, 0) AS fills, coalesce(executed, 0) AS executed_amount,
       CASE WHEN executed != 0 THEN paid / executed END AS avg_fill_price,
       CASE WHEN coalesce(executed, 0) > ordered_amount - 0.000000005 THEN 'filled'
            WHEN o.order_id IN (SELECT order_id FROM m WHERE event = 'order_deleted') THEN 'deleted'
            ELSE 'open' END AS outcome
FROM o LEFT JOIN e ON o.order_id = e.order_id
