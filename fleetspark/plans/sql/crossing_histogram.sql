-- Equal-width histograms of crossing durations per type: 40 bins over all
-- durations and 30 bins over durations up to 2,500 s, each view's bins shared
-- by both types; bins are closed on the left, the last also on the right.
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
views AS (SELECT 'all' AS view, 40 AS nb, CAST(NULL AS DOUBLE) AS cap
          UNION ALL SELECT 'short', 30, 2500.0),
d AS (SELECT v.view, v.nb, c.type, c.duration_seconds AS x FROM crossings c CROSS JOIN views v
      WHERE c.duration_seconds IS NOT NULL AND (v.cap IS NULL OR c.duration_seconds <= v.cap)),
r AS (SELECT view, MIN(x) AS lo, MAX(x) AS hi, ANY_VALUE(nb) AS nb FROM d GROUP BY view),
grid AS (SELECT t.view, t.type, CAST(b.bin AS INTEGER) AS bin, r.nb, r.lo, r.hi,
           CASE WHEN b.bin - 1 >= r.nb THEN r.hi ELSE r.lo + (b.bin - 1) * ((r.hi - r.lo) / r.nb) END AS bin_start,
           CASE WHEN b.bin >= r.nb THEN r.hi ELSE r.lo + b.bin * ((r.hi - r.lo) / r.nb) END AS bin_end
         FROM (SELECT DISTINCT view, type FROM d) t JOIN r USING (view), range(1, 41) b(bin)
         WHERE b.bin <= r.nb)
SELECT g.view, g.type, g.bin, g.bin_start, g.bin_end, CAST(COUNT(d.x) AS BIGINT) AS count
FROM grid g LEFT JOIN d ON d.view = g.view AND d.type = g.type AND (
  (g.hi = g.lo AND g.bin = 1)
  OR (g.hi > g.lo AND d.x >= g.bin_start AND (d.x < g.bin_end OR (g.bin = g.nb AND d.x <= g.bin_end))))
GROUP BY g.view, g.type, g.bin, g.bin_start, g.bin_end
