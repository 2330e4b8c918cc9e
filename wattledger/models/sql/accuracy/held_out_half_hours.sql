-- The fleet's latest week, with the earlier mean as the forecast to beat.
SELECT slot_start, true_kwh, avg(true_kwh) FILTER (NOT is_recent) OVER () AS baseline_kwh
FROM (
    SELECT start_utc AS slot_start, avg(consumption) AS true_kwh,
        start_utc > max(start_utc) OVER () - INTERVAL 7 DAY AS is_recent
    FROM regular_readings GROUP BY start_utc
) QUALIFY is_recent
