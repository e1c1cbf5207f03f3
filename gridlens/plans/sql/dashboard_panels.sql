-- uses: series_load, series_production, series_radiation, series_wind, series_production_vs_load
-- uses: series_net_demand, hourly_buy_score, hourly_profile_curve
WITH charts AS (
    SELECT 'series_load' AS panel, zone_id, ts, MAP {'load_w': load_w} AS measures FROM series_load
    UNION ALL SELECT 'series_production', zone_id, ts,
        MAP {'grid_solar_w': grid_solar_w, 'regional_solar_w': regional_solar_w,
             'grid_wind_w': grid_wind_w, 'regional_wind_w': regional_wind_w} FROM series_production
    UNION ALL SELECT 'series_radiation', zone_id, ts,
        MAP {'global_wm2': global_wm2, 'direct_wm2': direct_wm2, 'diffuse_wm2': diffuse_wm2} FROM series_radiation
    UNION ALL SELECT 'series_wind', zone_id, ts,
        MAP {'wind_model_kmh': wind_model_kmh, 'wind_mast_kmh': wind_mast_kmh,
             'wind_city_kmh': wind_city_kmh, 'wind_archive_kmh': wind_archive_kmh} FROM series_wind
    UNION ALL SELECT 'series_production_vs_load', zone_id, ts,
        MAP {'load_w': load_w, 'production_w': production_w} FROM series_production_vs_load
    UNION ALL SELECT 'series_net_demand', zone_id, ts, MAP {'net_demand_w': net_demand_w} FROM series_net_demand
    UNION ALL SELECT 'hourly_profile_curve', zone_id, ts,
        MAP {'correlation': correlation, 'buy_score': buy_score} FROM hourly_profile_curve
), stored(table_name, row_count, column_count) AS (
    SELECT 'hourly_load', count(*), 4 FROM hourly_load
    UNION ALL SELECT 'normalize_production', count(*), 6 FROM normalize_production
    UNION ALL SELECT 'normalize_wind', count(*), 6 FROM normalize_wind
    UNION ALL SELECT 'hourly_radiation', count(*), 5 FROM hourly_radiation
), placed AS (
    SELECT panel, zone_id, rank() OVER (PARTITION BY panel, zone_id ORDER BY ts) AS place, ts, NULL AS label, measures
    FROM charts
    UNION ALL SELECT 'hourly_buy_score', zone_id,
        rank() OVER (PARTITION BY zone_id ORDER BY buy_score DESC NULLS FIRST, hour_utc), NULL, hour_utc::VARCHAR,
        MAP {'avg_load_w': avg_load_w, 'avg_production_w': avg_production_w, 'avg_net_demand_w': avg_net_demand_w,
             'correlation': correlation, 'buy_score': buy_score, 'buy': buy} FROM hourly_buy_score
    UNION ALL SELECT 'table_profile', NULL, rank() OVER (ORDER BY table_name), NULL, table_name,
        MAP {'row_count': row_count::DOUBLE, 'column_count': column_count} FROM stored
)
SELECT panel, zone_id, place, ts, label, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value
FROM placed
