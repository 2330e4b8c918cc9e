SELECT meter_id, start_utc,
       CASE WHEN readings.consumption IS NULL THEN 'late' ELSE 'corrected' END AS change_kind,
       readings.consumption AS old_kwh, fetched.consumption AS new_kwh
FROM (
    SELECT * FROM good_results JOIN cursors USING (meter_id)
    WHERE start_utc < cursor_utc
    QUALIFY row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY page_id DESC, item_no DESC) = 1
) AS fetched
LEFT JOIN readings USING (meter_id, start_utc)
WHERE readings.consumption IS DISTINCT FROM fetched.consumption
