SELECT meter_id, start_utc, reading_id, consumption, end_utc, start_wall, end_wall, copy_count
FROM readings
JOIN (SELECT meter_id, start_utc, count(*) AS copy_count FROM versions GROUP BY ALL) USING (meter_id, start_utc)
