WITH archive AS (
    SELECT *, start_wall::TIME >= '23:30' OR start_wall::TIME < '05:30' AS in_band
    FROM (SELECT * FROM versions UNION ALL SELECT * FROM good_results WHERE usage_date >= '2021-07-01')
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, start_utc
        ORDER BY page_id DESC NULLS LAST, item_no DESC, reading_id DESC) = 1
),
restated AS (
    SELECT meter_id, usage_date,
           coalesce(sum(consumption) FILTER (NOT in_band), 0) AS peak_kwh,
           coalesce(sum(consumption) FILTER (in_band), 0) AS offpeak_kwh,
           sum(consumption) AS total_kwh
    FROM archive
    WHERE usage_date >= '2021-07-01'
    GROUP BY ALL
)
SELECT *, true AS is_restated FROM restated
UNION ALL
SELECT meter_id, usage_date, peak_kwh, offpeak_kwh, total_kwh, false
FROM current_days ANTI JOIN restated USING (meter_id, usage_date)
