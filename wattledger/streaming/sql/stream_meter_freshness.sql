SELECT meter_id, max(end_utc) AS latest_end_utc, max(loaded_at) AS last_loaded_at,
       coalesce(max(end_utc) < (SELECT max(end_utc) FROM versions) - INTERVAL 48 HOUR, true) AS is_silent
FROM meters
FULL JOIN versions USING (meter_id)
GROUP BY meter_id
