-- Fields picked by index from raw lines; header lines dropped by value.
WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM flight_lines)
SELECT file_name, line_no, p[2] AS month, p[5] AS airline, p[8] AS origin_airport,
       p[9] AS destination_airport, p[12] AS departure_delay, p[25] AS cancelled
FROM s
WHERE p[1] IS DISTINCT FROM 'YEAR'
