-- uses: feature_table
WITH examples AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start
    FROM feature_table
    WHERE solar_mw IS NOT NULL AND global_wm2 IS NOT NULL
), fits AS (
    SELECT w.zone_id, w.week_start, count(*) AS train_hours, regr_slope(solar_mw, global_wm2) AS slope,
           regr_intercept(solar_mw, global_wm2) AS intercept
    FROM (SELECT DISTINCT zone_id, week_start FROM examples) AS w
    JOIN examples AS e ON e.zone_id = w.zone_id AND e.week_start < w.week_start
    GROUP BY 1, 2
    HAVING count(*) >= 168 AND min(global_wm2) < max(global_wm2)
)
SELECT zone_id, week_start, train_hours, count(*) AS test_hours, slope,
       avg(abs(greatest(intercept + slope * global_wm2, 0) - solar_mw)) AS model_mae_mw,
       avg(abs(solar_lag_24h - solar_mw)) AS persistence_mae_mw
FROM examples
JOIN fits USING (zone_id, week_start)
WHERE solar_lag_24h IS NOT NULL
GROUP BY zone_id, week_start, train_hours, slope
