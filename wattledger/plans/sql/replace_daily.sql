WITH replacements AS (SELECT * FROM staged_days WHERE offpeak_kwh IS NOT NULL)
SELECT meter_id, usage_date, peak_kwh, offpeak_kwh, total_kwh
FROM stored_days ANTI JOIN replacements USING (meter_id, usage_date)
UNION ALL
SELECT meter_id, usage_date, 0, offpeak_kwh, 0 FROM replacements
