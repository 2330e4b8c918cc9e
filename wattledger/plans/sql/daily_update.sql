WITH archive AS (
    SELECT * FROM (
        SELECT * FROM versions
        UNION ALL
        SELECT good_results.* FROM good_results LEFT JOIN cursors USING (meter_id)
        WHERE start_utc >= coalesce(cursor_utc, TIMESTAMP '2021-01-01')
    )
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, start_utc
        ORDER BY page_id DESC NULLS LAST, item_no DESC, reading_id DESC) = 1
),
recomputed AS (
    SELECT meter_id, usage_date,
           coalesce(sum(consumption) FILTER (is_peak), 0) AS peak_kwh,
           coalesce(sum(consumption) FILTER (is_offpeak), 0) AS offpeak_kwh,
           sum(consumption) AS total_kwh
    FROM archive
    WHERE usage_date >= '2021-01-01'
    GROUP BY ALL
    HAVING count(page_id) > 0
)
SELECT * FROM recomputed
UNION ALL
SELECT meter_id, usage_date, peak_kwh, offpeak_kwh, total_kwh
FROM current_days ANTI JOIN recomputed USING (meter_id, usage_date)
