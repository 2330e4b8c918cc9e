WITH present AS (
    SELECT meter_id, timezone('Europe/London', timezone('UTC', start_utc))::DATE AS local_date,
           count(*) AS slots
    FROM regular_readings
    GROUP BY ALL
),
calendar AS (
    SELECT meter_id, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
           AS local_date
    FROM present
    GROUP BY meter_id
)
SELECT meter_id, local_date AS usage_date,
       ((epoch(timezone('Europe/London', (local_date + 1)::TIMESTAMP))
           - epoch(timezone('Europe/London', local_date::TIMESTAMP))) / 1800)::INTEGER AS expected_slots,
       coalesce(slots, 0)::INTEGER AS present_slots,
       expected_slots = present_slots AS is_complete
FROM calendar
LEFT JOIN present USING (meter_id, local_date)
