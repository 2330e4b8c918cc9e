SELECT meter_id, CASE WHEN isodow(start_wall) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
       (hour(start_wall) * 2 + minute(start_wall) // 30)::INTEGER AS slot_no,
       count(*) AS reading_count, avg(consumption) AS mean_kwh, median(consumption) AS median_kwh
FROM regular_readings
GROUP BY ALL
