SELECT page_id, item_no, meter_id, consumption, start_time AS interval_start, end_time AS interval_end,
       CASE WHEN consumption IS NULL THEN 'bad_consumption'
            WHEN start_time IN (SELECT text FROM valid_times)
             AND end_time IN (SELECT text FROM valid_times) THEN 'ok'
            ELSE 'bad_time' END AS status
FROM page_items
UNION ALL
SELECT page_id, 0, meter_id, NULL, NULL, NULL, 'bad_page' FROM checked_pages WHERE NOT is_good
