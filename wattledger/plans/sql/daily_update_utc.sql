WITH batch AS (
    SELECT meter_id, utc_date AS usage_date,
           sum(consumption) FILTER (is_utc_peak) AS peak_kwh,
           sum(consumption) FILTER (is_utc_offpeak) AS offpeak_kwh,
           sum(consumption) AS total_kwh
    FROM (
        SELECT * FROM good_results LEFT JOIN cursors USING (meter_id)
        WHERE start_utc >= '2021-01-01' AND (cursor_utc IS NULL OR start_utc >= cursor_utc)
        QUALIFY row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY page_id DESC, item_no DESC) = 1
    )
    GROUP BY meter_id, utc_date
),
summary AS (
    SELECT meter_id, usage_date, peak_kwh, offpeak_kwh, total_kwh FROM stored_days
    UNION ALL
    SELECT meter_id, usage_date, NULL, offpeak_kwh, NULL FROM batch WHERE offpeak_kwh IS NOT NULL
)
SELECT meter_id, usage_date, coalesce(batch.peak_kwh, summary.peak_kwh) AS peak_kwh,
       summary.offpeak_kwh, coalesce(batch.total_kwh, summary.total_kwh) AS total_kwh
FROM summary
LEFT JOIN batch USING (meter_id, usage_date)
