SELECT meter_id, count(*) AS estimated_rows
FROM raw_readings
GROUP BY ALL
HAVING count(*) > (SELECT count(*) FROM raw_readings) * 0.0015::DOUBLE
