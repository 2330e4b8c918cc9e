SELECT account_id, period_label, count(DISTINCT meter_id) AS meter_count,
       sum(peak_kwh) AS peak_kwh, sum(offpeak_kwh) AS offpeak_kwh, sum(total_kwh) AS total_kwh,
       CASE WHEN sum(total_kwh) > 0 THEN sum(offpeak_kwh) / sum(total_kwh) END AS offpeak_share
FROM (
    SELECT *, unnest([strftime(usage_date, '%Y-%m'), strftime(usage_date, '%Y'), 'all']) AS period_label
    FROM current_days
)
JOIN meters USING (meter_id)
WHERE account_id IS NOT NULL
GROUP BY account_id, period_label
