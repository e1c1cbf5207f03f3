-- uses: hourly_load, normalize_production, normalize_wind, hourly_radiation
WITH covered AS (
    SELECT zone_id, ts, 'load' AS source FROM hourly_load
    UNION SELECT zone_id, date_trunc('hour', ts), 'production' FROM normalize_production
    UNION SELECT zone_id, date_trunc('hour', ts), 'wind' FROM normalize_wind
    UNION SELECT zone_id, date_trunc('hour', ts), 'radiation' FROM hourly_radiation
), shared AS (
    SELECT zone_id, ts, ts - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY ts)) AS run
    FROM covered
    GROUP BY zone_id, ts
    HAVING count(*) = 4
), shared_runs AS (
    SELECT zone_id, ts, count(*) OVER (PARTITION BY zone_id, run) AS length FROM shared
)
SELECT zone_id, count(*) FILTER (source = 'load') AS load_hours,
       count(*) FILTER (source = 'production') AS production_hours, count(*) FILTER (source = 'wind') AS wind_hours,
       count(*) FILTER (source = 'radiation') AS radiation_hours, count(length) // 4 AS shared_hours,
       min(ts) FILTER (length > 0) AS first_shared, max(ts) FILTER (length > 0) AS last_shared,
       coalesce(max(length), 0) AS longest_shared_run
FROM covered
LEFT JOIN shared_runs USING (zone_id, ts)
GROUP BY zone_id
