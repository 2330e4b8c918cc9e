SELECT meter_id, consumption, start_wall AS start_time, end_wall AS end_time
FROM good_results
LEFT JOIN (SELECT meter_id, max(end_time) AS latest_end FROM end_readings GROUP BY ALL) USING (meter_id)
WHERE page_id IN (SELECT page_id FROM fetch_visits)
  AND start_wall >= coalesce(latest_end, TIMESTAMP '2021-01-01')
