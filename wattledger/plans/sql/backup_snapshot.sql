SELECT table_name, 'backup04-02-2022_03_15_00' AS backup_name, row_count, max_id, value_sum
FROM (
    SELECT 'raw_readings', count(*), max(reading_id), sum(consumption) FROM raw_readings
    UNION ALL SELECT 'staged_readings', count(*), max(staged_id), sum(consumption) FROM staged_readings
    UNION ALL SELECT 'stored_days', count(*), max(row_id), sum(total_kwh) FROM stored_days
    UNION ALL SELECT 'tariffs', count(*), max(tariff_id), sum(high_rate) FROM tariffs
) AS totals(table_name, row_count, max_id, value_sum)
