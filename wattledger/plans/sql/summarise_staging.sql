WITH replacements AS (SELECT * FROM staged_days WHERE offpeak_kwh IS NOT NULL),
summary AS (
    SELECT meter_id, usage_date, peak_kwh, offpeak_kwh, total_kwh
    FROM stored_days ANTI JOIN replacements USING (meter_id, usage_date)
    UNION ALL
    SELECT meter_id, usage_date, 0, offpeak_kwh, 0 FROM replacements
)
SELECT meter_id, usage_date, coalesce(batch.peak_kwh, summary.peak_kwh) AS peak_kwh,
       summary.offpeak_kwh, coalesce(batch.total_kwh, summary.total_kwh) AS total_kwh
FROM summary
LEFT JOIN staged_days batch USING (meter_id, usage_date)
