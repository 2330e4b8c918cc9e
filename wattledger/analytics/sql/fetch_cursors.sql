SELECT meter_id, coalesce(cursor_utc, TIMESTAMP '2021-01-01') AS period_from,
       cursor_utc IS NULL AS is_first_fetch,
       '/v1/electricity-meter-points/' || meter_point || '/meters/' || meter_serial || '/consumption/'
           AS request_path
FROM meters
LEFT JOIN cursors USING (meter_id)
