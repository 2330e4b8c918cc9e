SELECT meter_id, usage_date, offpeak_kwh FROM staged_days WHERE offpeak_kwh IS NOT NULL
