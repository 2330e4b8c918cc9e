-- London is either on UTC or an hour ahead of it.
WITH later AS (
    SELECT meter_id, consumption, end_time - to_hours(in_summer::INTEGER) AS end_utc,
           end_utc - INTERVAL 30 MINUTE AS start_utc
    FROM (
        SELECT *,
               timezone('Europe/London', timezone('UTC', end_time)) = end_time AS in_winter,
               timezone('Europe/London', timezone('UTC', end_time - INTERVAL 1 HOUR)) = end_time AS in_summer
        FROM end_readings
    )
    WHERE in_winter <> in_summer
    QUALIFY row_number() OVER (PARTITION BY meter_id, end_time ORDER BY archive_id DESC) = 1
)
SELECT meter_id, start_utc, end_utc, readings.consumption, 'raw_readings' AS origin,
       nullif(later.consumption, readings.consumption) AS disputed_kwh
FROM readings LEFT JOIN later USING (meter_id, start_utc, end_utc)
UNION ALL
SELECT meter_id, start_utc, end_utc, consumption, 'end_readings', NULL
FROM later
ANTI JOIN readings USING (meter_id, start_utc)
ANTI JOIN forward_readings AS old
    ON old.meter_id = later.meter_id AND old.start_utc < later.end_utc AND later.start_utc < old.end_utc
