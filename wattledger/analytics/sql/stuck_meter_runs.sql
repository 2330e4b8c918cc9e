SELECT meter_id, min(start_utc) AS run_start, max(end_utc) AS run_end, count(*) AS reading_count, consumption
FROM (
    SELECT *, epoch(start_utc) / 1800
              - row_number() OVER (PARTITION BY meter_id, consumption ORDER BY start_utc) AS run
    FROM regular_readings
)
GROUP BY meter_id, consumption, run
HAVING count(*) >= 12
