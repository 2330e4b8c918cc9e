SELECT meter_id, strftime(start_utc, '%Y-%m') AS month_label,
       coalesce(sum(at_close), 0) AS closed_kwh, sum(at_present) AS final_kwh,
       count(*) - count(at_close) AS late_readings,
       count(*) FILTER (at_close <> at_present) AS revised_readings
FROM (
    SELECT meter_id, start_utc, arg_max(consumption, reading_id) AS at_present,
           arg_max(consumption, reading_id) FILTER (loaded_at < last_day(start_utc) + 3) AS at_close
    FROM versions
    GROUP BY ALL
)
GROUP BY ALL
