WITH offers AS (
    SELECT meter_id, tariff_name, count(*) AS day_count, sum(cost) AS cost
    FROM product_days
    GROUP BY ALL
),
histories AS (SELECT meter_id, count(*) AS day_count FROM own_costs GROUP BY ALL),
compared AS (
    SELECT *, first(tariff_name) OVER cheapest AS best_tariff, first(cost) OVER cheapest AS best_cost
    FROM offers JOIN histories USING (meter_id, day_count)
    WINDOW cheapest AS (PARTITION BY meter_id ORDER BY round(cost, 6), tariff_name)
)
SELECT meter_id, tariff_name AS own_tariff, cost AS own_cost, best_tariff,
       greatest(cost - best_cost, 0) AS saving, day_count
FROM compared JOIN meters USING (meter_id, tariff_name)
