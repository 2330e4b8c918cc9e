WITH
page_documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM api_pages)
),
checked_pages AS (
    SELECT *, coalesce(json_type(document, '$.results') = 'ARRAY', false) AS is_good
    FROM page_documents
),
page_items AS (
    SELECT page_id, meter_id, item_no::INTEGER AS item_no,
           CASE WHEN json_type(item, '$.consumption') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(item, '$.consumption') AS DOUBLE) END AS consumption,
           json_extract_string(item, '$.interval_start') AS start_time,
           json_extract_string(item, '$.interval_end') AS end_time
    FROM (
        SELECT page_id, meter_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM (SELECT *, json_extract(document, '$.results[*]') AS items FROM checked_pages WHERE is_good)
    )
),
-- Every valid time text of the archive and the pages, on both clocks.
valid_times AS (
    SELECT text, wall,
           wall - to_minutes(CASE text[20] WHEN 'Z' THEN 0 WHEN '+' THEN minutes ELSE -minutes END) AS utc
    FROM (
        SELECT text, TRY_CAST(text[:19] AS TIMESTAMP) AS wall,
               TRY_CAST(text[21:22] AS BIGINT) * 60 + TRY_CAST(text[-2:] AS BIGINT) AS minutes
        FROM (
            SELECT unnest([start_time, end_time]) AS text FROM raw_readings
            UNION SELECT unnest([start_time, end_time]) FROM page_items
        )
        WHERE regexp_full_match(text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)')
    )
    WHERE wall >= TIMESTAMP '0001-01-01'
),
-- Valid rows of every source with their dates and bands. Staged rows have no UTC clock.
timed_rows AS (
    SELECT source_rows.*, s.wall AS start_wall, e.wall AS end_wall, s.utc AS start_utc, e.utc AS end_utc
    FROM (
        SELECT * FROM raw_readings
        UNION ALL BY NAME SELECT * FROM page_items WHERE consumption IS NOT NULL
    ) AS source_rows
    JOIN valid_times s ON s.text = start_time
    JOIN valid_times e ON e.text = end_time
    UNION ALL BY NAME
    SELECT staged_id, meter_id, consumption, start_time AS start_wall, end_time AS end_wall
    FROM staged_readings
),
banded_rows AS (
    SELECT *,
           start_wall::DATE AS usage_date,
           start_wall::TIME >= '00:30' AND start_wall::TIME < '04:30' AS is_offpeak,
           end_wall::TIME <= '00:30'
               OR start_wall::TIME >= '04:30' AND end_wall::TIME <= '23:30' AS is_peak,
           start_utc::DATE AS utc_date,
           start_utc::TIME >= '00:30' AND start_utc::TIME < '04:30' AS is_utc_offpeak,
           end_utc::TIME <= '00:30'
               OR start_utc::TIME >= '04:30' AND end_utc::TIME <= '23:30' AS is_utc_peak,
           epoch(start_utc) % 1800 = 0 AND epoch(end_utc) - epoch(start_utc) = 1800 AS is_regular
    FROM timed_rows
),
versions AS (SELECT * FROM banded_rows WHERE reading_id IS NOT NULL),
good_results AS (SELECT * FROM banded_rows WHERE page_id IS NOT NULL),
readings AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY meter_id, start_utc ORDER BY reading_id DESC) = 1
),
forward_readings AS (SELECT * FROM readings WHERE end_utc > start_utc),
regular_readings AS (SELECT * FROM readings WHERE is_regular),
cursors AS (SELECT meter_id, max(end_utc) AS cursor_utc FROM versions GROUP BY ALL),
staged_days AS (
    SELECT meter_id, usage_date,
           sum(consumption) FILTER (is_peak) AS peak_kwh,
           sum(consumption) FILTER (is_offpeak) AS offpeak_kwh,
           sum(consumption) AS total_kwh,
           count(*) AS reading_count
    FROM banded_rows
    WHERE staged_id IS NOT NULL AND usage_date >= '2021-01-01'
    GROUP BY ALL
),
utc_days AS (
    SELECT meter_id, utc_date,
           sum(consumption) FILTER (is_utc_peak) AS peak_kwh,
           sum(consumption) FILTER (is_utc_offpeak) AS offpeak_kwh,
           sum(consumption) AS total_kwh
    FROM versions
    WHERE utc_date >= '2021-01-01'
    GROUP BY ALL
),
current_days AS (
    SELECT * FROM stored_days
    WHERE usage_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date ORDER BY row_id DESC) = 1
),
day_totals AS (SELECT meter_id, usage_date, total_kwh FROM current_days WHERE total_kwh IS NOT NULL),
priced_days AS (
    SELECT meter_id, usage_date, tariff_id, tariff_name,
           sum(CASE WHEN is_cheap THEN consumption ELSE 0 END) AS low_kwh,
           sum(CASE WHEN is_cheap THEN 0 ELSE consumption END) AS high_kwh,
           sum(consumption * CASE WHEN is_cheap THEN coalesce(low_rate, high_rate) ELSE high_rate END)
               + coalesce(any_value(standing_charge), 0) AS cost
    FROM (
        SELECT *,
               regexp_full_match(band_start || '/' || band_end,
                   '([01]\d|2[0-3]):[0-5]\d:[0-5]\d/([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               AND CASE WHEN band_start <= band_end THEN clock >= band_start AND clock < band_end
                        ELSE clock >= band_start OR clock < band_end END AS is_cheap
        FROM (SELECT *, strftime(start_wall, '%H:%M:%S') AS clock FROM readings)
        JOIN tariffs ON usage_date >= coalesce(valid_from, DATE '0001-01-01')
                    AND usage_date <= coalesce(valid_to, DATE '9999-12-31')
        WHERE usage_date >= '2021-01-01' AND high_rate IS NOT NULL
    )
    GROUP BY meter_id, usage_date, tariff_id, tariff_name
),
product_days AS (
    SELECT * FROM priced_days
    QUALIFY row_number() OVER (PARTITION BY meter_id, usage_date, tariff_name ORDER BY tariff_id DESC) = 1
),
own_costs AS (
    SELECT meter_id, usage_date, total_kwh, tariff_id, cost
    FROM (
        SELECT meter_id, usage_date, sum(consumption) AS total_kwh
        FROM readings WHERE usage_date >= '2021-01-01' GROUP BY ALL
    )
    LEFT JOIN meters USING (meter_id)
    LEFT JOIN product_days USING (meter_id, usage_date, tariff_name)
),
fetch_answers AS (
    SELECT * FROM checked_pages
    QUALIFY row_number() OVER (PARTITION BY meter_id, fetch_id, url ORDER BY page_id DESC) = 1
),
fetch_starts AS (SELECT meter_id, fetch_id, arg_min(url, page_id) AS url FROM api_pages GROUP BY ALL),
fetch_visits AS (
    WITH RECURSIVE asked AS (
        SELECT * FROM fetch_starts
        UNION
        SELECT meter_id, fetch_id, json_extract_string(document, '$.next')
        FROM asked JOIN fetch_answers USING (meter_id, fetch_id, url)
        WHERE is_good AND json_extract_string(document, '$.next') IS NOT NULL
    )
    SELECT * FROM asked LEFT JOIN fetch_answers USING (meter_id, fetch_id, url)
)
