-- The latest landed line of every flight.
WITH l AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM flight_lines),
r AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{4}') AND regexp_full_match(f[2], '[0-9]{1,2}')
                  AND regexp_full_match(f[3], '[0-9]{1,2}')
                 THEN TRY_CAST(f[1] || '-' || f[2] || '-' || f[3] AS DATE) END AS flight_date
  FROM l WHERE len(f) >= 12 AND f[1] != 'YEAR')
SELECT flight_date, nullif(f[5], '') AS airline, nullif(f[6], '') AS flight_number,
       nullif(f[8], '') AS origin_airport, nullif(f[9], '') AS destination_airport,
       nullif(f[10], '') AS scheduled_departure,
       CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS departure_delay,
       CASE WHEN coalesce(nullif(f[25], ''), '0') = '0' THEN 0 ELSE 1 END AS cancelled,
       nullif(f[26], '') AS cancellation_reason, file_name, line_no
FROM r WHERE flight_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_date, f[5], f[6], f[8], f[10]
                           ORDER BY file_name DESC, line_no DESC) = 1
