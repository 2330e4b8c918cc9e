SELECT meter_id, usage_date,
       CASE WHEN row_id IS NULL THEN 0 ELSE summary.peak_kwh END AS peak_kwh,
       coalesce(batch.offpeak_kwh, summary.offpeak_kwh) AS offpeak_kwh,
       CASE WHEN row_id IS NULL THEN 0 ELSE summary.total_kwh END AS total_kwh,
       CASE WHEN row_id IS NULL THEN 'inserted'
            WHEN batch.offpeak_kwh IS NULL THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM current_days summary
FULL JOIN (SELECT * FROM staged_days WHERE offpeak_kwh IS NOT NULL) batch USING (meter_id, usage_date)
