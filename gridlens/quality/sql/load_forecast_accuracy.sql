-- uses: valid_readings
WITH errors AS (
    SELECT zone_id, ts, forecast, load_mw, forecast_mw - load_mw AS miss
    FROM valid_readings UNPIVOT (forecast_mw FOR forecast IN (dayaheadforecast, mostrecentforecast))
    WHERE isfinite(forecast_mw)
)
SELECT zone_id, date_trunc('month', ts)::DATE AS month_start, forecast, count(*) AS pairs, avg(miss) AS bias_mw,
       avg(abs(miss)) AS mae_mw, sqrt(avg(miss * miss)) AS rmse_mw, avg(abs(miss) / nullif(abs(load_mw), 0)) AS mape
FROM errors
GROUP BY 1, 2, 3
