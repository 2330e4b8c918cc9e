SELECT meter_id, slot_start,
       sum(consumption * shared / date_diff('second', start_utc, end_utc)) AS kwh,
       sum(shared)::BIGINT AS covered_seconds
FROM (
    SELECT *, date_diff('second', greatest(start_utc, slot_start),
                        least(end_utc, slot_start + INTERVAL 30 MINUTE)) AS shared
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, start_utc), end_utc, INTERVAL 30 MINUTE))
                  AS slot_start
        FROM forward_readings
    )
)
GROUP BY ALL
