WITH windows AS (
    SELECT meter_id, opening, sum(consumption) AS total_kwh,
           coalesce(sum(consumption) FILTER (
               (hour(start_wall) * 60 + minute(start_wall) - opening + 1440) % 1440 < 240), 0) AS kwh
    FROM (SELECT meter_id, start_wall, consumption, unnest(range(0, 1440, 30)) AS opening FROM readings)
    GROUP BY ALL
)
SELECT meter_id, printf('%02d:%02d', opening // 60, opening % 60) AS window_start, kwh AS window_kwh,
       max(kwh) FILTER (opening = 30) OVER (PARTITION BY meter_id) AS offpeak_kwh, total_kwh
FROM windows
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(kwh, 6) DESC, opening) = 1
