-- Market bars of each minute with an executed trade, counting its first delivery only.
WITH v AS MATERIALIZED (
  SELECT * FROM fill_messages
  WHERE json_valid(value) AND NOT regexp_matches(value, '[:\[,]\s*[-+]?(NaN|Infinity)\s*[,}\]]')),
f AS (
  SELECT *, TRY_CAST(json_extract_string(value, '$.data.id') AS HUGEINT) AS id,
         TRY_CAST(json_extract_string(value, '$.data.microtimestamp') AS BIGINT) AS micros,
         TRY_CAST(json_extract_string(value, '$.data.price') AS DOUBLE) AS price,
         TRY_CAST(json_extract_string(value, '$.data.amount') AS DOUBLE) AS amount
  FROM v
  WHERE json_type(value, '$.event') = 'VARCHAR' AND json_extract_string(value, '$.event') = 'trade'
    AND json_type(value, '$.data.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(value, '$.data.microtimestamp') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(value, '$.data.microtimestamp'), '[+-]?[0-9]+')
    AND json_type(value, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(value, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
one AS (
  SELECT * FROM f WHERE micros IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1)
SELECT make_timestamp(micros // 60000000 * 60000000) AS window_start,
       make_timestamp((micros // 60000000 + 1) * 60000000) AS window_end,
       count(*) AS trade_count, first(price ORDER BY micros, id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY micros, id) AS close_price,
       sum(amount) AS volume, sum(amount * price) AS sales_total
FROM one GROUP BY micros // 60000000
