-- uses: current_daily_files
WITH zone_days AS (
    SELECT zone_id, unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY))::DATE AS file_day
    FROM daily_fetches
    GROUP BY zone_id
), expected AS (
    SELECT *, unnest(['solar', 'wind', 'capacity_solar', 'capacity_wind']) AS feed FROM zone_days
), attempts AS (
    SELECT zone_id, feed, file_day, count(*) AS tried FROM daily_fetches GROUP BY ALL
)
SELECT zone_id, feed, file_day,
       CASE WHEN tried IS NULL THEN 'absent' WHEN file_id IS NULL THEN 'failed'
            WHEN len(lines) <= 1 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(tried, 0) AS fetches, file_id, len(lines[2:]) AS data_lines
FROM expected
LEFT JOIN attempts USING (zone_id, feed, file_day)
LEFT JOIN current_daily_files USING (zone_id, feed, file_day)
