-- The true numbers of meters that the sketches estimate.
WITH seen AS (SELECT utc_date, meter_id, count(*) AS rows FROM versions GROUP BY ALL)
SELECT usage_date, sum(rows) FILTER (utc_date = usage_date)::BIGINT AS rows,
    count(DISTINCT meter_id) FILTER (utc_date = usage_date) AS true_1d,
    count(DISTINCT meter_id) FILTER (utc_date > usage_date - 7) AS true_7d,
    count(DISTINCT meter_id) AS true_28d
FROM (SELECT DISTINCT utc_date AS usage_date FROM seen)
JOIN seen ON utc_date BETWEEN usage_date - 27 AND usage_date GROUP BY ALL
