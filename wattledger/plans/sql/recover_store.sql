WITH results AS (
    SELECT good_results.*, CASE WHEN fetched_at < '2022-02-01' THEN 1 ELSE 2 END AS run
    FROM good_results JOIN checked_pages USING (page_id)
),
first_archive AS (
    SELECT *, 0 AS run FROM versions
    UNION ALL
    SELECT results.* FROM results LEFT JOIN cursors USING (meter_id)
    WHERE run = 1 AND start_utc >= coalesce(cursor_utc, TIMESTAMP '2021-01-01')
),
second_archive AS (
    SELECT * FROM first_archive
    UNION ALL
    SELECT results.*
    FROM results
    LEFT JOIN (SELECT meter_id, max(end_utc) AS cursor_utc FROM first_archive GROUP BY ALL) USING (meter_id)
    WHERE run = 2 AND start_utc >= coalesce(cursor_utc, TIMESTAMP '2021-01-01')
),
recomputed AS (
    SELECT after_run, meter_id, usage_date, sum(consumption) AS total_kwh
    FROM (
        SELECT *
        FROM (SELECT *, 1 AS after_run FROM first_archive UNION ALL SELECT *, 2 FROM second_archive)
        QUALIFY row_number() OVER (
            PARTITION BY after_run, meter_id, start_utc
            ORDER BY run DESC, page_id DESC, item_no DESC, reading_id DESC) = 1
    )
    WHERE usage_date >= '2021-01-01'
    GROUP BY after_run, meter_id, usage_date
    HAVING max(run) = after_run
)
SELECT meter_id, usage_date, arg_max(total_kwh, after_run) AS total_kwh,
       max(total_kwh) FILTER (after_run = 1) AS restored_kwh
FROM recomputed
GROUP BY ALL
