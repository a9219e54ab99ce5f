-- Minutes of arrival delay per airline and cause, and the cause's share of the airline's minutes.
WITH causes AS (
  SELECT airline, 'air_system' AS cause, air_system_delay AS minutes FROM flights
  UNION ALL SELECT airline, 'security', security_delay FROM flights
  UNION ALL SELECT airline, 'airline', airline_delay FROM flights
  UNION ALL SELECT airline, 'late_aircraft', late_aircraft_delay FROM flights
  UNION ALL SELECT airline, 'weather', weather_delay FROM flights
), sums AS (
  SELECT airline, cause, count(*) FILTER (minutes > 0) AS flights, sum(minutes)::BIGINT AS minutes
  FROM causes WHERE minutes IS NOT NULL GROUP BY ALL
)
SELECT s.airline AS airline_code, coalesce(n.name, 'Unknown') AS airline_name, s.cause, s.flights, s.minutes,
       s.minutes / nullif(sum(s.minutes) OVER (PARTITION BY s.airline), 0)::DOUBLE AS share
FROM sums s
LEFT JOIN (SELECT iata_code, max(airline) AS name FROM airlines GROUP BY iata_code) n ON s.airline = n.iata_code
