SELECT meter_id, usage_date, summary.peak_kwh, summary.offpeak_kwh,
       coalesce(batch.total_kwh, summary.total_kwh) AS total_kwh
FROM stored_days summary
LEFT JOIN staged_days batch USING (meter_id, usage_date)
