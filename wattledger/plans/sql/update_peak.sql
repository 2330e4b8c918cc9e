SELECT meter_id, usage_date, coalesce(batch.peak_kwh, summary.peak_kwh) AS peak_kwh,
       summary.offpeak_kwh, summary.total_kwh
FROM stored_days summary
LEFT JOIN staged_days batch USING (meter_id, usage_date)
