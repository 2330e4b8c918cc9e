SELECT meter_id, month_label, reading_count, 2 * consumption AS standby_kw,
       consumption * reading_count / month_kwh AS standby_share
FROM (
    SELECT meter_id, consumption, strftime(start_wall, '%Y-%m') AS month_label,
           count(*) OVER same_month AS reading_count, sum(consumption) OVER same_month AS month_kwh,
           row_number() OVER (same_month ORDER BY consumption) AS place
    FROM regular_readings
    WHERE consumption > 0
    WINDOW same_month AS (PARTITION BY meter_id, date_trunc('month', start_wall))
)
WHERE place = (reading_count + 9) // 10
