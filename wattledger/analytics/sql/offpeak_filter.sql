SELECT staged_id, meter_id, consumption, start_wall, end_wall
FROM banded_rows
WHERE staged_id IS NOT NULL AND is_offpeak
