SELECT meter_id, usage_date, start_utc AS crossed_start_utc, running_kwh
FROM (
    SELECT *, sum(consumption) OVER (PARTITION BY meter_id, usage_date ORDER BY start_utc) AS running_kwh
    FROM readings
)
WHERE round(running_kwh, 6) >= 30
QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY start_utc) = 1
