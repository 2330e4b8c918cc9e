SELECT date_trunc('hour', start_utc) - to_hours(age) AS window_start,
       window_start + INTERVAL 4 HOUR AS window_end,
       count(*) AS reading_count, sum(consumption) AS total_kwh
FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM readings)
GROUP BY window_start
