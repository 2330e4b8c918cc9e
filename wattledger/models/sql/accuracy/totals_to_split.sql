-- The daily totals that the uses must add up to.
SELECT meter_id, usage_date, month(usage_date) AS month, has_charger,
    sum(consumption) AS kwh
FROM readings LEFT JOIN meters USING (meter_id) GROUP BY ALL
