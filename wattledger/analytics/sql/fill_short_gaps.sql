SELECT meter_id, start_utc + to_minutes(30 * place) AS slot_start, gap_slots,
       round(consumption + (next_kwh - consumption) * place / (gap_slots + 1), 9) AS estimated_kwh
FROM (
    SELECT *, unnest(generate_series(1, gap_slots)) AS place
    FROM (
        SELECT *, lead(consumption) OVER meter AS next_kwh,
               (date_diff('minute', end_utc, lead(start_utc) OVER meter) // 30)::INTEGER AS gap_slots
        FROM regular_readings
        WINDOW meter AS (PARTITION BY meter_id ORDER BY start_utc)
    )
    WHERE gap_slots BETWEEN 1 AND 4
)
