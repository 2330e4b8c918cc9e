-- Each meter's latest week, with its earlier mean as the forecast to beat.
SELECT meter_id, usage_date, total_kwh AS true_kwh,
    avg(total_kwh) FILTER (age >= 7) OVER meter AS baseline_kwh
FROM (
    SELECT *, max(usage_date) OVER (PARTITION BY meter_id) - usage_date AS age
    FROM day_totals
)
WINDOW meter AS (PARTITION BY meter_id)
QUALIFY age < 7 AND count(*) FILTER (age >= 7) OVER meter >= 28
