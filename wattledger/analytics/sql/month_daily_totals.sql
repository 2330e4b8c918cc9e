SELECT meter_id, strftime(start_utc, '%d') AS day_text, sum(consumption) AS total_kwh
FROM versions
WHERE year(start_utc) = 2022 AND month(start_utc) = 1
GROUP BY ALL
