WITH used AS (
    SELECT *, strftime(start_utc, '%Y-%m') AS month_label
    FROM regular_readings JOIN meters USING (meter_id)
    WHERE account_id IS NOT NULL
)
SELECT *
FROM (
    SELECT account_id, month_label, start_utc AS slot_start, sum(consumption) AS coincident_kwh,
           count(*) AS meter_count
    FROM used GROUP BY ALL
)
JOIN (
    SELECT account_id, month_label, sum(own_peak) AS separate_peaks_kwh
    FROM (SELECT account_id, month_label, meter_id, max(consumption) AS own_peak FROM used GROUP BY ALL)
    GROUP BY ALL
) USING (account_id, month_label)
QUALIFY row_number() OVER (
    PARTITION BY account_id, month_label ORDER BY round(coincident_kwh, 6) DESC, slot_start) = 1
