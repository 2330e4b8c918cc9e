SELECT meter_id, usage_date,
       coalesce(sum(consumption) FILTER (is_peak), 0) AS peak_kwh,
       coalesce(sum(consumption) FILTER (is_offpeak), 0) AS offpeak_kwh,
       sum(consumption) AS total_kwh
FROM readings
WHERE usage_date >= '2021-01-01'
GROUP BY ALL
