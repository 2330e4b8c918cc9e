SELECT DISTINCT meter_id, start_utc, end_utc, consumption FROM versions
