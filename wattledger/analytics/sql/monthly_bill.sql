SELECT meter_id, strftime(usage_date, '%Y-%m') AS month_label,
       count(tariff_id) AS priced_days, count(*) - count(tariff_id) AS unpriced_days,
       sum(total_kwh) AS total_kwh, sum(cost) AS cost
FROM own_costs
GROUP BY ALL
