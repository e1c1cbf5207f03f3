-- uses: municipal_hours, normalize_production
WITH summed AS (
    SELECT zone_id, feed, ts, sum(power_mw) AS municipal FROM municipal_hours GROUP BY 1, 2, 3
), regional AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, avg(regional_solar_mw) AS solar, avg(regional_wind_mw) AS wind
    FROM normalize_production
    GROUP BY 1, 2
), compared AS (
    SELECT *, if(feed = 'solar', solar, wind) AS reported FROM summed JOIN regional USING (zone_id, ts)
)
SELECT zone_id, feed, ts::DATE AS day, count(*) AS hours, sum(municipal) AS municipal_mwh,
       sum(reported) AS reported_mwh, municipal_mwh / nullif(reported_mwh, 0) AS ratio,
       abs(municipal_mwh - reported_mwh) > 0.05 * abs(reported_mwh) AS mismatch
FROM compared
WHERE reported IS NOT NULL
GROUP BY 1, 2, 3
