WITH RECURSIVE passes AS (
    SELECT meter_id, 0 AS pass_no, count(*) AS all_days, list(total_kwh) AS kept FROM day_totals GROUP BY ALL
    UNION ALL
    SELECT meter_id, pass_no + 1, all_days, remaining
    FROM (
        SELECT *, list_filter(kept, lambda total: abs(total - mean) <= 3 * spread + 0.000001) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM passes)
    )
    WHERE len(remaining) < len(kept)
)
SELECT meter_id, list_avg(kept) AS typical_kwh, len(kept) AS kept_days,
       all_days - len(kept) AS removed_days, pass_no AS round_count
FROM passes
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY meter_id)
