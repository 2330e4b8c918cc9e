-- London is either on UTC or an hour ahead of it.
SELECT archive_id, meter_id, consumption, end_utc - INTERVAL 30 MINUTE AS start_utc, end_utc,
       CASE WHEN in_winter AND in_summer THEN 'ambiguous'
            WHEN in_winter OR in_summer THEN 'ok'
            ELSE 'nonexistent' END AS status
FROM (
    SELECT *,
           timezone('Europe/London', timezone('UTC', end_time)) = end_time AS in_winter,
           timezone('Europe/London', timezone('UTC', end_time - INTERVAL 1 HOUR)) = end_time AS in_summer,
           CASE WHEN in_winter <> in_summer THEN end_time - to_hours(in_summer::INTEGER) END AS end_utc
    FROM end_readings
)
