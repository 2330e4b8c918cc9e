SELECT meter_id, usage_date, peak_kwh FROM staged_days WHERE peak_kwh IS NOT NULL
