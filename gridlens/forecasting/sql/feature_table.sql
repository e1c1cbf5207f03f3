-- uses: normalize_production, hourly_radiation, normalize_wind
WITH produced AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, avg(grid_solar_mw) AS solar_mw, avg(grid_wind_mw) AS wind_mw
    FROM normalize_production
    GROUP BY 1, 2
), sunlight AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, avg(global_wm2) AS global_wm2, avg(direct_wm2) AS direct_wm2,
           avg(diffuse_wm2) AS diffuse_wm2
    FROM hourly_radiation
    GROUP BY 1, 2
), speeds AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, avg(wind_model_kmh) AS wind_kmh FROM normalize_wind GROUP BY 1, 2
), joined AS (
    SELECT * FROM produced JOIN sunlight USING (zone_id, ts) JOIN speeds USING (zone_id, ts)
)
SELECT j.*, hour_ago.solar_mw AS solar_lag_1h, day_ago.solar_mw AS solar_lag_24h, hour_ago.wind_mw AS wind_lag_1h,
       day_ago.wind_mw AS wind_lag_24h, hour(j.ts)::INT AS hour_utc, isodow(j.ts)::INT AS weekday,
       month(j.ts)::INT AS month
FROM joined AS j
LEFT JOIN produced AS hour_ago ON hour_ago.zone_id = j.zone_id AND hour_ago.ts = j.ts - INTERVAL 1 HOUR
LEFT JOIN produced AS day_ago ON day_ago.zone_id = j.zone_id AND day_ago.ts = j.ts - INTERVAL 24 HOUR
