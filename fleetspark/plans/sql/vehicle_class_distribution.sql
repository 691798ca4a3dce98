-- Pings per vehicle class 1-9 with share (half-even, 2 decimals) and description.
WITH k AS (SELECT CAST(vehicleClass AS INTEGER) AS vehicleClass FROM pings WHERE vehicleClass BETWEEN 1 AND 9),
c AS (SELECT vehicleClass, COUNT(*) AS Count FROM k GROUP BY vehicleClass)
SELECT vehicleClass, Count,
       round_even(Count * 100.0 / SUM(Count) OVER () * 100, 0) / 100 AS Percentage,
       CASE vehicleClass WHEN 1 THEN 'Light passenger van/minibus' WHEN 2 THEN 'Medium truck'
            WHEN 3 THEN 'Heavy truck' WHEN 4 THEN 'Bus' WHEN 5 THEN 'Ambulance' WHEN 6 THEN 'Pick-up'
            WHEN 7 THEN 'Tractor' WHEN 8 THEN 'Tricycle' WHEN 9 THEN 'Scooter/motorbike' END AS Description
FROM c
