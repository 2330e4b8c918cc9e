SELECT meter_id, fetch_id,
       CASE WHEN bool_or(is_good AND json_extract_string(document, '$.next') IS NULL) THEN 'complete'
            WHEN bool_or(NOT is_good) THEN 'bad_page'
            WHEN bool_or(page_id IS NULL) THEN 'missing_page'
            ELSE 'loop' END AS outcome,
       count(*) FILTER (is_good) AS page_count,
       coalesce(sum(json_array_length(document, '$.results')) FILTER (is_good), 0)::BIGINT AS result_count,
       max(TRY_CAST(json_extract_string(document, '$.count') AS BIGINT)) FILTER (
           is_good AND visit.url = start.url AND json_type(document, '$.count') IN ('BIGINT', 'UBIGINT')
       ) AS declared_count
FROM fetch_visits AS visit
JOIN fetch_starts AS start USING (meter_id, fetch_id)
GROUP BY meter_id, fetch_id
