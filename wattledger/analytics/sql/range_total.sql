SELECT meter_id,
       sum(consumption) FILTER (start_wall >= '2022-01-01' AND end_wall < '2022-01-02') AS total_kwh
FROM meters
LEFT JOIN versions USING (meter_id)
GROUP BY ALL
