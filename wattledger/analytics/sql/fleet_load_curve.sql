SELECT start_utc AS slot_start, count(*) AS meter_count, sum(consumption) AS total_kwh,
       avg(consumption) AS mean_kwh, first(meter_id ORDER BY consumption DESC, meter_id) AS top_meter_id
FROM regular_readings
GROUP BY ALL
