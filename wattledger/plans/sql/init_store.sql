SELECT unnest(['archive', 'staging', 'daily']) AS table_name, 0::BIGINT AS row_count
UNION ALL
SELECT 'tariff', count(*) FROM tariffs
