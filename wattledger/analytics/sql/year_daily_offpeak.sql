SELECT meter_id, strftime(start_utc, '%Y') AS year_text, strftime(start_utc, '%m') AS month_text,
       strftime(start_utc, '%d') AS day_text, sum(consumption) AS offpeak_kwh
FROM versions
WHERE year(start_utc) = 2021 AND is_utc_offpeak
GROUP BY ALL
