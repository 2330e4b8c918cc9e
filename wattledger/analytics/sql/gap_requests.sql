WITH gaps AS (
    SELECT meter_id, start_utc AS gap_end,
           max(end_utc) OVER (PARTITION BY meter_id ORDER BY start_utc
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM forward_readings
    QUALIFY gap_start < gap_end
),
periods AS (
    SELECT meter_id, min(gap_start) AS period_from, max(gap_end) AS period_to,
           sum(epoch(gap_end) - epoch(gap_start))::BIGINT AS missing_seconds
    FROM gaps
    GROUP BY meter_id, gap_start::DATE
)
SELECT periods.*,
       'https://api.supplier.example/v1/electricity-meter-points/' || meter_point
       || '/meters/' || meter_serial || '/consumption/'
       || '?period_from=' || url_encode(strftime(period_from, '%Y-%m-%dT%H:%M:%SZ'))
       || '&period_to=' || url_encode(strftime(period_to, '%Y-%m-%dT%H:%M:%SZ')) AS url
FROM periods JOIN meters USING (meter_id)
WHERE url IS NOT NULL
