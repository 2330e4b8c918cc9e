SELECT meter_id, usage_date, coalesce(peak_kwh, 0) AS peak_kwh, coalesce(offpeak_kwh, 0) AS offpeak_kwh,
       total_kwh, reading_count
FROM staged_days
