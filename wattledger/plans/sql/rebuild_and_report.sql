SELECT meter_id, strftime(utc_date, '%Y-%m') AS month_label,
       sum(peak_kwh) AS peak_kwh, sum(offpeak_kwh) AS offpeak_kwh, sum(total_kwh) AS total_kwh
FROM utc_days
WHERE utc_days.offpeak_kwh IS NOT NULL
GROUP BY ALL
