-- Zones of the site visitors: in the study rectangle, else near when the WGS-84
-- distance to the site centre (22.54238, 88.304) is at most 1,600 m, else far.
-- The distance is Vincenty's inverse formula, five iterations as CTE steps.
WITH v AS (
  SELECT deviceId, try_strptime(trim(gpsTime), '%Y-%m-%d %H:%M:%S') AS gpsTime, latitude, longitude, deviceSpeed
  FROM site_pings
  WHERE regexp_full_match(trim(gpsTime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM v WHERE gpsTime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
vis AS (SELECT deviceId, gpsTime, latitude, longitude, deviceSpeed FROM valid
        WHERE deviceId IN (SELECT deviceId FROM valid WHERE latitude BETWEEN 22.534 AND 22.546 AND longitude BETWEEN 88.294 AND 88.308)),
g0 AS (SELECT *, sin(u1) AS su1, cos(u1) AS cu1, sin(u2) AS su2, cos(u2) AS cu2, big_l AS lam
       FROM (SELECT *, atan((1 - (1.0 / 298.257223563)) * tan(radians(latitude))) AS u1, atan((1 - (1.0 / 298.257223563)) * tan(radians(22.54238))) AS u2,
                    radians(88.304 - longitude) AS big_l FROM vis)),
s0a AS (SELECT *, sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
       su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM g0),
s0b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM s0a),
s0c AS (SELECT *, 1.0 - sa * sa AS c2a FROM s0b),
s0d AS (SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m FROM s0c),
l0 AS (SELECT * EXCLUDE (lam, c), big_l + (1 - c) * (1.0 / 298.257223563) * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))) AS lam
       FROM (SELECT *, (1.0 / 298.257223563) / 16 * c2a * (4 + (1.0 / 298.257223563) * (4 - 3 * c2a)) AS c FROM s0d)),
s1a AS (SELECT * EXCLUDE (ss, cs, sg, sa, c2a, c2m), sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
       su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM l0),
s1b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM s1a),
s1c AS (SELECT *, 1.0 - sa * sa AS c2a FROM s1b),
s1d AS (SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m FROM s1c),
l1 AS (SELECT * EXCLUDE (lam, c), big_l + (1 - c) * (1.0 / 298.257223563) * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))) AS lam
       FROM (SELECT *, (1.0 / 298.257223563) / 16 * c2a * (4 + (1.0 / 298.257223563) * (4 - 3 * c2a)) AS c FROM s1d)),
s2a AS (SELECT * EXCLUDE (ss, cs, sg, sa, c2a, c2m), sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
       su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM l1),
s2b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM s2a),
s2c AS (SELECT *, 1.0 - sa * sa AS c2a FROM s2b),
s2d AS (SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m FROM s2c),
l2 AS (SELECT * EXCLUDE (lam, c), big_l + (1 - c) * (1.0 / 298.257223563) * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))) AS lam
       FROM (SELECT *, (1.0 / 298.257223563) / 16 * c2a * (4 + (1.0 / 298.257223563) * (4 - 3 * c2a)) AS c FROM s2d)),
s3a AS (SELECT * EXCLUDE (ss, cs, sg, sa, c2a, c2m), sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
       su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM l2),
s3b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM s3a),
s3c AS (SELECT *, 1.0 - sa * sa AS c2a FROM s3b),
s3d AS (SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m FROM s3c),
l3 AS (SELECT * EXCLUDE (lam, c), big_l + (1 - c) * (1.0 / 298.257223563) * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))) AS lam
       FROM (SELECT *, (1.0 / 298.257223563) / 16 * c2a * (4 + (1.0 / 298.257223563) * (4 - 3 * c2a)) AS c FROM s3d)),
s4a AS (SELECT * EXCLUDE (ss, cs, sg, sa, c2a, c2m), sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
       su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM l3),
s4b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM s4a),
s4c AS (SELECT *, 1.0 - sa * sa AS c2a FROM s4b),
s4d AS (SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m FROM s4c),
l4 AS (SELECT * EXCLUDE (lam, c), big_l + (1 - c) * (1.0 / 298.257223563) * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))) AS lam
       FROM (SELECT *, (1.0 / 298.257223563) / 16 * c2a * (4 + (1.0 / 298.257223563) * (4 - 3 * c2a)) AS c FROM s4d)),
s5a AS (SELECT * EXCLUDE (ss, cs, sg, sa, c2a, c2m), sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
       su1 * su2 + cu1 * cu2 * cos(lam) AS cs FROM l4),
s5b AS (SELECT *, atan2(ss, cs) AS sg, CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sin(lam) / ss END AS sa FROM s5a),
s5c AS (SELECT *, 1.0 - sa * sa AS c2a FROM s5b),
s5d AS (SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2m FROM s5c),
fin AS (SELECT *, c2a * ((6378137.0 * 6378137.0 - ((1 - (1.0 / 298.257223563)) * 6378137.0) * ((1 - (1.0 / 298.257223563)) * 6378137.0)) / (((1 - (1.0 / 298.257223563)) * 6378137.0) * ((1 - (1.0 / 298.257223563)) * 6378137.0))) AS u_sq FROM s5d),
ab AS (SELECT *, 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq))) AS big_a,
              u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq))) AS big_b FROM fin),
dist AS (SELECT *, CASE WHEN ss = 0 THEN 0.0 ELSE ((1 - (1.0 / 298.257223563)) * 6378137.0) * big_a * (sg - big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
                - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) END AS d FROM ab),
z AS (SELECT deviceId, gpsTime, latitude, longitude, deviceSpeed,
             latitude BETWEEN 22.52 AND 22.56 AND longitude BETWEEN 88.28 AND 88.32 AS inside_area,
             COALESCE(d <= 1600.0, false) AS within_radius FROM dist)
SELECT *, CASE WHEN inside_area THEN 'in' WHEN within_radius THEN 'near' ELSE 'far' END AS zone FROM z
