-- Records, vehicles, stay points and mean moving speed of the dashboard selection.
WITH v AS (
  SELECT deviceId, try_strptime(trim(gpsTime), '%Y-%m-%d %H:%M:%S') AS gpsTime, latitude, longitude, deviceSpeed
  FROM site_pings
  WHERE regexp_full_match(trim(gpsTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM v WHERE gpsTime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
area AS (SELECT *, CAST(hour(gpsTime) AS INTEGER) AS hour FROM valid
         WHERE latitude BETWEEN 22.50 AND 22.54 AND longitude BETWEEN 88.29 AND 88.32),
l AS (SELECT *, lag(latitude) OVER (PARTITION BY deviceId ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS plat,
                    lag(longitude) OVER (PARTITION BY deviceId ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS plon FROM area),
f AS (SELECT deviceId, gpsTime, latitude, longitude, deviceSpeed,
        coalesce(deviceSpeed = 0 AND abs(latitude - plat) <= 1e-5 + 1e-5 * abs(plat)
                 AND abs(longitude - plon) <= 1e-5 + 1e-5 * abs(plon), false) AS is_stationary
      FROM l),
g AS (SELECT *, SUM(CASE WHEN is_stationary IS DISTINCT FROM prev THEN 1 ELSE 0 END) OVER (PARTITION BY deviceId ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, lag(is_stationary) OVER (PARTITION BY deviceId ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS prev FROM f)),
stays AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT deviceId, run FROM g WHERE is_stationary))
SELECT (SELECT COUNT(*) FROM area) AS records, (SELECT COUNT(DISTINCT deviceId) FROM area) AS vehicles,
       (SELECT n FROM stays) AS stay_points, (SELECT AVG(deviceSpeed) FROM area WHERE deviceSpeed > 0) AS mean_speed
