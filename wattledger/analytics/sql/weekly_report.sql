SELECT meter_id, date_trunc('week', usage_date)::DATE AS week_start,
       sum(peak_kwh) AS peak_kwh, sum(offpeak_kwh) AS offpeak_kwh, sum(total_kwh) AS total_kwh,
       count(DISTINCT usage_date) AS day_count
FROM stored_days
WHERE usage_date IS NOT NULL
GROUP BY ALL
