-- Per whole-minute window and kind of event: priced trades, mean price and total sales.
WITH t AS (
  SELECT CASE WHEN json_type(value, '$.event') = 'VARCHAR'
              THEN json_extract_string(value, '$.event') END AS event,
         CASE WHEN json_type(value, '$.data.datetime') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(value, '$.data.datetime'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.data.datetime') AS BIGINT) END AS s,
         CASE WHEN json_type(value, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(value, '$.data.price')::DOUBLE END AS price,
         CASE WHEN json_type(value, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN json_extract_string(value, '$.data.amount')::DOUBLE END AS amount
  FROM trade_messages
  WHERE json_valid(value) AND NOT regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]')
    AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'OBJECT')
SELECT make_timestamp((s - s % 60) * 1000000) AS window_start,
       make_timestamp((s - s % 60 + 60) * 1000000) AS window_end, event,
       count(price)::BIGINT AS trade_count, avg(price) AS avg_price, sum(amount * price) AS sales_total
FROM t WHERE s IS NOT NULL
GROUP BY s - s % 60, event
