-- Every value of each month and band, against which quantiles are ranked.
SELECT strftime(start_wall, '%Y-%m') AS month_label,
    if(is_offpeak, 'offpeak', 'peak') AS band,
    list(consumption ORDER BY consumption) AS kwh
FROM regular_readings
GROUP BY ALL
