-- Raw lines with a delay field (seen), those that parse, and the rest.
WITH s AS (SELECT string_split(line, ',') AS p FROM flight_lines),
k AS (SELECT p[12] AS d FROM s WHERE p[1] IS DISTINCT FROM 'YEAR' AND p[12] IS NOT NULL AND p[12] <> '')
SELECT count(*)::BIGINT AS seen,
       count(*) FILTER (WHERE regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS INTEGER) IS NOT NULL)::BIGINT AS parsed,
       (count(*) - count(*) FILTER (WHERE regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS INTEGER) IS NOT NULL))::BIGINT AS bad_number
FROM k
