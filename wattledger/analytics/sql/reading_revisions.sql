SELECT *, (row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY reading_id))::INTEGER AS revision_no
FROM (
    SELECT reading_id, meter_id, start_utc, loaded_at,
           lag(consumption) OVER (PARTITION BY meter_id, start_utc ORDER BY reading_id) AS old_kwh,
           consumption AS new_kwh
    FROM versions
)
WHERE old_kwh <> new_kwh
