SELECT delay_days, count(*) AS reading_count, count(DISTINCT meter_id) AS meter_count,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT meter_id,
           greatest((epoch_us(loaded_at) - epoch_us(end_utc)) // 86400000000, 0)::INTEGER AS delay_days
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY loaded_at, reading_id) = 1
)
GROUP BY delay_days
