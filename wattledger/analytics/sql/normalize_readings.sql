SELECT reading_id, meter_id, start_wall, end_wall, start_utc, end_utc, usage_date,
       (hour(start_wall) * 3600 + minute(start_wall) * 60 + second(start_wall))::INTEGER AS start_second,
       year(start_wall)::INTEGER AS year_no,
       strftime(start_wall, '%m') AS month_text,
       strftime(start_wall, '%d') AS day_text,
       strftime(start_wall, '%Y-%m') AS month_label,
       is_offpeak, is_peak
FROM raw_readings
LEFT JOIN versions USING (reading_id, meter_id)
