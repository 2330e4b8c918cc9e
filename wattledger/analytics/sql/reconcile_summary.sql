SELECT meter_id, usage_date, coalesce(copies, 0) AS stored_rows, stored_kwh, archive_kwh,
       CASE WHEN copies IS NULL THEN 'not_stored'
            WHEN archive_kwh IS NULL THEN 'no_readings'
            WHEN abs(stored_kwh - archive_kwh) < 0.0005 THEN 'equal'
            ELSE 'differs' END AS status
FROM (
    SELECT meter_id, usage_date, count(*) AS copies, last(total_kwh ORDER BY row_id) AS stored_kwh
    FROM stored_days WHERE usage_date IS NOT NULL GROUP BY ALL
)
FULL JOIN (
    SELECT meter_id, usage_date, sum(consumption) AS archive_kwh
    FROM readings WHERE usage_date >= '2021-01-01' GROUP BY ALL
) USING (meter_id, usage_date)
