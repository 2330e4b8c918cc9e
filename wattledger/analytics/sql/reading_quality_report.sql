SELECT meter_id, count(reading_id) AS row_count,
       count(reading_id) - count(start_utc) AS bad_time_rows,
       count(*) FILTER (end_utc <= start_utc) AS reversed_rows,
       count(*) FILTER (NOT is_regular) AS off_grid_rows,
       count(*) FILTER (numbered.consumption < 0) AS negative_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM raw_readings
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY reading_id) AS copy_no
    FROM versions
) AS numbered USING (reading_id, meter_id)
FULL JOIN meters USING (meter_id)
GROUP BY meter_id
