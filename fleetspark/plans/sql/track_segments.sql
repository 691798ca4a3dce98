-- Disjoint three-point pieces of each device track.
WITH v AS (
  SELECT deviceId, try_strptime(trim(gpsTime), '%Y-%m-%d %H:%M:%S') AS gpsTime, latitude, longitude, deviceSpeed
  FROM site_pings
  WHERE regexp_full_match(trim(gpsTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM v WHERE gpsTime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
area AS (SELECT *, CAST(hour(gpsTime) AS INTEGER) AS hour FROM valid
         WHERE latitude BETWEEN 22.50 AND 22.54 AND longitude BETWEEN 88.29 AND 88.32),
r AS (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS rn FROM area),
w AS (SELECT deviceId, rn, {'latitude': latitude, 'longitude': longitude} AS p0,
        lead({'latitude': latitude, 'longitude': longitude}, 1) OVER (PARTITION BY deviceId ORDER BY rn) AS p1,
        lead({'latitude': latitude, 'longitude': longitude}, 2) OVER (PARTITION BY deviceId ORDER BY rn) AS p2 FROM r)
SELECT deviceId, CAST((rn - 1) // 3 AS BIGINT) AS segment, [p0, p1, p2] AS points FROM w
WHERE (rn - 1) % 3 = 0 AND p2 IS NOT NULL
