SELECT month_label, meter_id, total_kwh,
       rank() OVER (PARTITION BY month_label ORDER BY total_kwh DESC) AS usage_rank,
       (rank() OVER (PARTITION BY month_label ORDER BY total_kwh) - 1)
           / count(*) OVER (PARTITION BY month_label) AS share_below
FROM (
    SELECT strftime(usage_date, '%Y-%m') AS month_label, meter_id, round(sum(total_kwh), 6) AS total_kwh
    FROM day_totals
    GROUP BY ALL
)
