SELECT zone_id, <<instant time_text>> AS ts,
       <<finite regional_solar_kwh>> / 1000 AS regional_solar_mw,
       <<finite regional_wind_kwh>> / 1000 AS regional_wind_mw,
       <<finite grid_solar_kwh>> / 1000 AS grid_solar_mw,
       <<finite grid_wind_kwh>> / 1000 AS grid_wind_mw,
       <<utc received_at>> AS received_at
FROM production_raw
WHERE ts IS NOT NULL
