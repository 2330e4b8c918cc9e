SELECT meter_id, strftime(usage_date, '%Y-%m') AS month_label,
       sum(peak_kwh) AS peak_kwh, sum(offpeak_kwh) AS offpeak_kwh, sum(total_kwh) AS total_kwh
FROM stored_days
WHERE usage_date IS NOT NULL
GROUP BY ALL
