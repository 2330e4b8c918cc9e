WITH means AS (
    SELECT meter_id, date_trunc('month', usage_date) AS opening, count(*) AS day_count,
           avg(total_kwh) AS mean_kwh
    FROM day_totals
    GROUP BY ALL
)
SELECT this.meter_id, strftime(this.opening, '%Y-%m') AS month_label, this.day_count, this.mean_kwh,
       earlier.mean_kwh AS previous_mean_kwh,
       CASE WHEN earlier.mean_kwh > 0 THEN this.mean_kwh / earlier.mean_kwh END AS usage_ratio
FROM means this
LEFT JOIN means earlier ON earlier.meter_id = this.meter_id
                       AND earlier.opening = this.opening - INTERVAL 1 MONTH
