WITH repaired AS (
    SELECT *, CASE WHEN year_no BETWEEN 1 AND 31 AND day_no BETWEEN 1000 AND 9999
                   THEN TRY(make_date(day_no, month_no, year_no))
                   WHEN year_no BETWEEN 1000 AND 9999
                   THEN TRY(make_date(year_no, month_no, day_no)) END AS usage_date
    FROM stored_ymd
)
SELECT meter_id, usage_date, peak_kwh, offpeak_kwh, total_kwh, origin
FROM (
    SELECT *, 'stored_days' AS origin FROM stored_days
    UNION ALL BY NAME SELECT *, 'stored_ymd' AS origin FROM repaired
)
WHERE usage_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY origin, row_id DESC) = 1
