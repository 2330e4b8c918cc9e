-- The means from which load shapes are made.
SELECT meter_id, hour(start_wall) * 2 + minute(start_wall) // 30 AS slot_no,
    avg(consumption) AS kwh
FROM regular_readings
GROUP BY ALL
