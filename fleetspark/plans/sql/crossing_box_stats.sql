-- Box-plot figures of crossing durations per start hour and type.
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
c AS (SELECT *, CAST(hour(from_time) AS INTEGER) AS hour,
        CASE WHEN isodow(from_time) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type FROM crossings),
q AS (SELECT hour, type, COUNT(*) AS n, quantile_cont(duration_seconds, 0.25) AS q1, quantile_cont(duration_seconds, 0.5) AS median,
        quantile_cont(duration_seconds, 0.75) AS q3 FROM c GROUP BY hour, type),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT MIN(duration_seconds) FROM c WHERE c.hour = q.hour AND c.type = q.type AND duration_seconds >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        (SELECT MAX(duration_seconds) FROM c WHERE c.hour = q.hour AND c.type = q.type AND duration_seconds <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM q)
SELECT hour, type, n, q1, median, q3, iqr, whisker_low, whisker_high,
  (SELECT COUNT(*) FROM c WHERE c.hour = w.hour AND c.type = w.type AND (duration_seconds < whisker_low OR duration_seconds > whisker_high)) AS outliers FROM w
