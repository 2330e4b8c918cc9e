SELECT today.meter_id, today.usage_date, today.total_kwh,
       avg(other.total_kwh) FILTER (other.usage_date > today.usage_date - 7) AS mean_7d,
       avg(other.total_kwh) FILTER (other.usage_date > today.usage_date - 28) AS mean_28d,
       count(*) FILTER (other.usage_date > today.usage_date - 28) AS days_28d,
       sum(other.total_kwh) FILTER (other.usage_date >= date_trunc('month', today.usage_date))
           AS month_to_date_kwh
FROM day_totals today
JOIN day_totals other ON other.meter_id = today.meter_id
                     AND other.usage_date BETWEEN today.usage_date - 31 AND today.usage_date
GROUP BY ALL
