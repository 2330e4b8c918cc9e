SELECT meter_id, tariff_name, cost
FROM (SELECT meter_id, tariff_name, count(*) AS day_count, sum(cost) AS cost FROM product_days GROUP BY ALL)
JOIN (
    SELECT meter_id, count(DISTINCT usage_date) AS day_count
    FROM readings WHERE usage_date >= '2021-01-01' GROUP BY ALL
) USING (meter_id, day_count)
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(cost, 6), tariff_name) = 1
