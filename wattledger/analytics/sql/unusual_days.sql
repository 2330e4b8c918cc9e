SELECT *,
       CASE WHEN round(total_kwh, 6) > round(2 * usual_kwh, 6) THEN 'high'
            WHEN round(total_kwh, 6) < round(usual_kwh / 2, 6) THEN 'low' END AS direction
FROM (
    SELECT today.meter_id, today.usage_date, today.total_kwh, median(other.total_kwh) AS usual_kwh
    FROM day_totals today
    JOIN day_totals other ON other.meter_id = today.meter_id
                         AND other.usage_date BETWEEN today.usage_date - 28 AND today.usage_date - 1
    GROUP BY ALL
    HAVING count(*) >= 14
)
WHERE usual_kwh > 0 AND direction IS NOT NULL
