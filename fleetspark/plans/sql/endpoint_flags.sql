-- First ping INBOUND, last OUTBOUND, others OUT per device.
WITH v AS (
  SELECT deviceId, try_strptime(trim(gpsTime), '%Y-%m-%d %H:%M:%S') AS gpsTime, latitude, longitude, deviceSpeed
  FROM site_pings
  WHERE regexp_full_match(trim(gpsTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM v WHERE gpsTime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
area AS (SELECT *, CAST(hour(gpsTime) AS INTEGER) AS hour FROM valid
         WHERE latitude BETWEEN 22.50 AND 22.54 AND longitude BETWEEN 88.29 AND 88.32),
r AS (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS rn, COUNT(*) OVER (PARTITION BY deviceId) AS n FROM area)
SELECT deviceId, gpsTime, latitude, longitude, deviceSpeed,
  CASE WHEN rn = n THEN 'OUTBOUND' WHEN rn = 1 THEN 'INBOUND' ELSE 'OUT' END AS io_flag FROM r
