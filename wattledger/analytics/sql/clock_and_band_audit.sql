SELECT meter_id,
       coalesce(sum(consumption) FILTER (is_offpeak), 0) AS offpeak_wall_kwh,
       coalesce(sum(consumption) FILTER (is_utc_offpeak), 0) AS offpeak_utc_kwh,
       count(*) FILTER (usage_date <> utc_date) AS moved_readings,
       coalesce(sum(consumption) FILTER (NOT is_offpeak AND NOT is_peak), 0) AS unbanded_kwh,
       coalesce(sum(consumption) FILTER (is_offpeak AND is_peak), 0) AS double_banded_kwh
FROM readings
GROUP BY ALL
