-- uses: ingest_grid_feeds, municipal_hours
WITH grid AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, avg(measured) FILTER (feed = 'solar_pv') AS grid_solar_mw,
           avg(measured) FILTER (feed = 'wind_power') AS grid_wind_mw
    FROM ingest_grid_feeds
    WHERE feed <> 'total_load' AND measured IS NOT NULL
    GROUP BY 1, 2
), regional AS (
    SELECT zone_id, ts, sum(power_mw) FILTER (feed = 'solar') AS regional_solar_mw,
           sum(power_mw) FILTER (feed = 'wind') AS regional_wind_mw
    FROM municipal_hours
    GROUP BY 1, 2
)
SELECT * FROM grid FULL JOIN regional USING (zone_id, ts)
