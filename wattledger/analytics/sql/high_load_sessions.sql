SELECT meter_id, min(start_utc) AS session_start, max(end_utc) AS session_end,
       sum(consumption) AS total_kwh, coalesce(sum(consumption) FILTER (is_offpeak), 0) AS offpeak_kwh
FROM (
    SELECT *, epoch(start_utc) / 1800 - row_number() OVER (PARTITION BY meter_id ORDER BY start_utc) AS run
    FROM regular_readings
    WHERE consumption >= 1.5
)
GROUP BY meter_id, run
HAVING count(*) >= 2
