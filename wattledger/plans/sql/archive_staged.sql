SELECT meter_id, consumption, end_time FROM end_readings
UNION ALL
SELECT meter_id, consumption, end_time FROM staged_readings
