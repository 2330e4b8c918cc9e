SELECT meter_id,
       count(*) FILTER (has_expired) AS removed_rows,
       count(*) FILTER (NOT has_expired) AS kept_rows,
       count(DISTINCT usage_date) FILTER (has_expired) AS expired_days,
       coalesce(sum(consumption) FILTER (has_expired AND counts), 0) AS expired_kwh,
       coalesce(sum(consumption) FILTER (NOT has_expired AND counts), 0) AS kept_kwh,
       max(end_utc) AS cursor_utc
FROM (
    SELECT raw.meter_id, raw.consumption, versions.end_utc, readings.usage_date,
           coalesce(readings.usage_date < '2021-10-01', false) AS has_expired,
           readings.reading_id = raw.reading_id AS counts
    FROM raw_readings AS raw
    LEFT JOIN versions ON versions.reading_id = raw.reading_id
    LEFT JOIN readings ON readings.meter_id = raw.meter_id AND readings.start_utc = versions.start_utc
)
GROUP BY ALL
