-- Gaussian kernel density of crossing durations per type (at least two
-- durations with non-zero spread) on 200 points from min - 3h to max + 3h,
-- with Scott's bandwidth h = sample deviation * n^(-1/5).
WITH v AS (
  SELECT deviceId, try_strptime(trim(gpsTime), '%Y-%m-%d %H:%M:%S') AS gpsTime, latitude, longitude, deviceSpeed
  FROM site_pings
  WHERE regexp_full_match(trim(gpsTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM v WHERE gpsTime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
vis AS (SELECT deviceId, gpsTime, latitude, longitude, deviceSpeed FROM valid
        WHERE deviceId IN (SELECT deviceId FROM valid WHERE latitude BETWEEN 22.534 AND 22.546 AND longitude BETWEEN 88.294 AND 88.308)),
-- With the default shapes the 1.6 km circle lies inside the rectangle's gap, so zones are in or far.
z AS (SELECT *, CAST(gpsTime AS DATE) AS date,
        CASE WHEN latitude BETWEEN 22.52 AND 22.56 AND longitude BETWEEN 88.28 AND 88.32 THEN 'in' ELSE 'far' END AS zone FROM vis),
l AS (SELECT *, lag(zone) OVER (PARTITION BY deviceId, date ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS pz,
              lag(gpsTime) OVER (PARTITION BY deviceId, date ORDER BY gpsTime, latitude, longitude, deviceSpeed NULLS FIRST) AS from_time FROM z),
crossings AS (SELECT deviceId, date, CASE WHEN pz = 'far' AND zone = 'in' THEN 'entry' ELSE 'exit' END AS type,
        from_time, gpsTime AS to_time, (epoch_ms(gpsTime) - epoch_ms(from_time)) / 1000.0 AS duration_seconds
      FROM l WHERE (pz = 'far' AND zone = 'in') OR (pz = 'in' AND zone = 'far')),
s AS (SELECT type, COUNT(*) AS n, stddev_samp(duration_seconds) AS sd,
             MIN(duration_seconds) AS lo, MAX(duration_seconds) AS hi
      FROM crossings WHERE duration_seconds IS NOT NULL GROUP BY type),
b AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT type, n, h, p.point, (lo - 3 * h) + p.point * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x
      FROM b, range(0, 200) p(point))
SELECT g.type, CAST(g.point AS INTEGER) AS point, g.x,
       SUM(exp(-0.5 * ((g.x - c.duration_seconds) / g.h) * ((g.x - c.duration_seconds) / g.h))
           / (g.h * sqrt(2 * pi()))) / g.n AS density
FROM g JOIN crossings c ON c.type = g.type AND c.duration_seconds IS NOT NULL
GROUP BY g.type, g.point, g.x, g.n
