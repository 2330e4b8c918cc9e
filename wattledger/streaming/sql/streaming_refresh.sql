SELECT meter_id, usage_date,
       coalesce(sum(consumption) FILTER (is_peak), 0) AS peak_kwh,
       coalesce(sum(consumption) FILTER (is_offpeak), 0) AS offpeak_kwh,
       sum(consumption) AS total_kwh
FROM (
    SELECT * FROM good_results
    QUALIFY row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY page_id DESC, item_no DESC) = 1
)
WHERE usage_date >= '2021-01-01'
GROUP BY ALL
