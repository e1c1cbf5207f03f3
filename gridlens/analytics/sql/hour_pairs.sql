-- uses: hourly_load, normalize_production
SELECT l.zone_id, l.ts, load_mw, grid_solar_mw, grid_wind_mw,
       coalesce(regional_solar_mw, 0) AS regional_solar_mw, coalesce(regional_wind_mw, 0) AS regional_wind_mw,
       grid_solar_mw + grid_wind_mw + coalesce(regional_solar_mw, 0) + coalesce(regional_wind_mw, 0) AS production_mw
FROM hourly_load AS l
JOIN normalize_production AS p ON p.zone_id = l.zone_id AND date_trunc('hour', p.ts) = l.ts
