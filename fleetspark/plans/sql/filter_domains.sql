-- Sorted distinct devices and hours of the dashboard area.
WITH v AS (
  SELECT deviceId, try_strptime(trim(gpsTime), '%Y-%m-%d %H:%M:%S') AS gpsTime, latitude, longitude, deviceSpeed
  FROM site_pings
  WHERE regexp_full_match(trim(gpsTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM v WHERE gpsTime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
area AS (SELECT *, CAST(hour(gpsTime) AS INTEGER) AS hour FROM valid
         WHERE latitude BETWEEN 22.50 AND 22.54 AND longitude BETWEEN 88.29 AND 88.32)
SELECT 'device' AS kind, CAST(row_number() OVER (ORDER BY deviceId) - 1 AS BIGINT) AS pos, deviceId AS value FROM (SELECT DISTINCT deviceId FROM area)
UNION ALL
SELECT 'hour', CAST(row_number() OVER (ORDER BY hour) - 1 AS BIGINT), CAST(hour AS VARCHAR) FROM (SELECT DISTINCT hour FROM area)
