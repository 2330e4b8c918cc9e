-- The half hours to estimate, with each meter's mean as the estimate to beat.
WITH steps AS (
    SELECT *, lead(start_utc) OVER (meter ORDER BY start_utc) AS next_start,
        avg(consumption) FILTER (day(start_utc) <> 15) OVER meter AS usual_kwh
    FROM regular_readings WINDOW meter AS (PARTITION BY meter_id)
)
SELECT meter_id, start_utc AS slot_start, consumption AS true_kwh,
    coalesce(usual_kwh, 0) AS baseline_kwh
FROM steps WHERE day(start_utc) = 15
UNION ALL
SELECT meter_id, unnest(range(end_utc, next_start, INTERVAL 30 MINUTE)), NULL, NULL
FROM steps WHERE date_diff('minute', end_utc, next_start) / 30 BETWEEN 5 AND 336
