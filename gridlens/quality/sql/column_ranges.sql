-- uses: hourly_load, normalize_production, normalize_wind, hourly_radiation
WITH measures (table_name, names) AS (
    VALUES ('load', ['load_mw']),
           ('production', ['regional_solar_mw', 'regional_wind_mw', 'grid_solar_mw', 'grid_wind_mw']),
           ('wind', ['wind_model_kmh', 'wind_mast_kmh', 'wind_city_kmh', 'wind_archive_kmh']),
           ('radiation', ['global_wm2', 'direct_wm2', 'diffuse_wm2'])
), cells AS (
    SELECT ts, 'load_mw' AS column_name, load_mw AS cell FROM hourly_load
    UNION ALL SELECT ts, name, cell FROM normalize_production UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('_mw')))
    UNION ALL SELECT ts, name, cell FROM normalize_wind UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('_kmh')))
    UNION ALL SELECT ts, name, cell FROM hourly_radiation UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('_wm2')))
)
SELECT table_name, column_name, count(cell) AS value_count, count(ts) - count(cell) AS null_count,
       min(cell) AS min_value, max(cell) AS max_value, avg(cell) AS mean_value,
       min(ts) FILTER (cell IS NOT NULL) AS first_ts, max(ts) FILTER (cell IS NOT NULL) AS last_ts
FROM (SELECT table_name, unnest(names) AS column_name FROM measures)
LEFT JOIN cells USING (column_name)
GROUP BY 1, 2
