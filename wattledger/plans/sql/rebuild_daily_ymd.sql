SELECT meter_id, year(utc_date)::INTEGER AS year_no, month(utc_date)::INTEGER AS month_no,
       day(utc_date)::INTEGER AS day_no, peak_kwh, offpeak_kwh, total_kwh
FROM utc_days
WHERE offpeak_kwh IS NOT NULL
