SELECT reading_id, meter_id, consumption, start_utc, end_utc
FROM versions
WHERE year(start_utc) = 2021
