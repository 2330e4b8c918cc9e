SELECT meter_id, strftime(start_wall, '%Y-%m') AS month_label, max(kw) AS max_kw,
       first(start_utc ORDER BY round(kw, 6) DESC, start_utc) AS max_start_utc,
       sum(consumption) / sum(length_hours) AS mean_kw,
       CASE WHEN max_kw > 0 THEN mean_kw / max_kw END AS load_factor
FROM (
    SELECT *, date_diff('second', start_utc, end_utc) / 3600 AS length_hours, consumption / length_hours AS kw
    FROM forward_readings
)
GROUP BY meter_id, month_label
