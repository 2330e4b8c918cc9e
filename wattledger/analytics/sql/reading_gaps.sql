SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (
    SELECT meter_id,
           max(end_utc) OVER (PARTITION BY meter_id ORDER BY start_utc
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
           start_utc AS gap_end
    FROM forward_readings
)
WHERE gap_start < gap_end
