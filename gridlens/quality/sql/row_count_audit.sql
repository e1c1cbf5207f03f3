-- uses: hourly_load, normalize_production, normalize_wind, hourly_radiation
SELECT 'load' AS table_name, count(*) AS row_count FROM hourly_load
UNION ALL SELECT 'production', count(*) FROM normalize_production
UNION ALL SELECT 'wind', count(*) FROM normalize_wind
UNION ALL SELECT 'radiation', count(*) FROM hourly_radiation
