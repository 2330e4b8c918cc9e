SELECT earlier.reading_id AS earlier_id, later.reading_id AS later_id, earlier.meter_id,
       date_diff('second', later.start_utc, least(earlier.end_utc, later.end_utc)) AS overlap_seconds
FROM (
    SELECT * FROM forward_readings
    QUALIFY end_utc > lead(start_utc) OVER (PARTITION BY meter_id ORDER BY start_utc)
) AS earlier
JOIN forward_readings later ON later.meter_id = earlier.meter_id
                           AND later.start_utc > earlier.start_utc AND later.start_utc < earlier.end_utc
