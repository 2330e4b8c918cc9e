SELECT reading_id, meter_id, consumption, start_wall, end_wall
FROM versions
WHERE start_wall >= '2022-01-01' AND end_wall < '2022-01-02'
