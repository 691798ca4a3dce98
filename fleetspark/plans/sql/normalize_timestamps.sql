-- Epoch-millisecond ping times as text beside their timestamp; out-of-range values give null.
SELECT CAST(gpsTime AS VARCHAR) AS raw,
       CASE WHEN gpsTime BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(gpsTime * 1000) END AS ts
FROM pings
