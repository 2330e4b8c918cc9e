WITH RECURSIVE answers AS (
    SELECT * FROM checked_pages
    QUALIFY row_number() OVER (PARTITION BY meter_id, url ORDER BY page_id DESC) = 1
),
asked AS (
    SELECT meter_id, 'https://api.supplier.example/v1/electricity-meter-points/' || meter_point
                     || '/meters/' || meter_serial || '/consumption/' AS url
    FROM meters
    UNION
    SELECT meter_id, json_extract_string(document, '$.next')
    FROM asked JOIN answers USING (meter_id, url)
    WHERE is_good
)
SELECT meter_id, consumption, start_time, end_time
FROM good_results
WHERE page_id IN (SELECT page_id FROM asked JOIN answers USING (meter_id, url))
