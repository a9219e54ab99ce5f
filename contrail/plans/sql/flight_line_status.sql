-- How the delay reader treats each raw line.
WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM flight_lines)
SELECT file_name, line_no,
       CASE WHEN p[1] = 'YEAR' THEN 'header'
            WHEN p[12] IS NULL THEN 'too_short'
            WHEN p[12] = '' THEN 'empty_delay'
            WHEN NOT regexp_full_match(p[12], '[+-]?[0-9]+') OR TRY_CAST(p[12] AS INTEGER) IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       len(p)::INTEGER AS fields
FROM s
