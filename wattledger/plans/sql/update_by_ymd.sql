SELECT row_id, summary.meter_id, year_no, month_no, day_no,
       coalesce(sums.peak_kwh, summary.peak_kwh) AS peak_kwh, summary.offpeak_kwh,
       coalesce(sums.total_kwh, summary.total_kwh) AS total_kwh
FROM stored_ymd summary
LEFT JOIN utc_days sums ON sums.meter_id = summary.meter_id AND year(utc_date) = year_no
                       AND month(utc_date) = month_no AND day(utc_date) = day_no
