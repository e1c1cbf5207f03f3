-- uses: daily_coverage, valid_readings, received_production
WITH early_load AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start, avg(load_mw) AS load_mw
    FROM valid_readings
    WHERE received_at < ts::DATE + 1
    GROUP BY 1, 2
), at_midnight AS (
    SELECT p.zone_id, ts::DATE AS day,
           avg(grid_solar_mw + grid_wind_mw + coalesce(regional_solar_mw, 0) + coalesce(regional_wind_mw, 0))
               / nullif(avg(load_mw), 0) AS first_ratio,
           CASE WHEN first_ratio >= 0.30 THEN 1 ELSE 0 END AS first_buy
    FROM received_production AS p
    JOIN early_load AS l ON l.zone_id = p.zone_id AND hour_start = date_trunc('hour', ts)
    WHERE received_at < ts::DATE + 1
    GROUP BY 1, 2
)
SELECT zone_id, day, first_ratio, first_buy, ratio AS final_ratio, buy AS final_buy,
       coalesce(first_buy <> buy, false) AS flipped
FROM daily_coverage
LEFT JOIN at_midnight USING (zone_id, day)
