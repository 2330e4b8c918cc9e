SELECT meter_id, usage_date, total_kwh FROM staged_days
