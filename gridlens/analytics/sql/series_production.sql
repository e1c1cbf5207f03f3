-- uses: normalize_production
SELECT zone_id, ts, grid_solar_mw * 1e6 AS grid_solar_w, regional_solar_mw * 1e6 AS regional_solar_w,
       grid_wind_mw * 1e6 AS grid_wind_w, regional_wind_mw * 1e6 AS regional_wind_w
FROM normalize_production
WHERE ts BETWEEN '2026-01-01' AND '2026-04-01'
