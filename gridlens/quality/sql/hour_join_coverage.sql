-- uses: hourly_load, normalize_production
WITH produced AS (
    SELECT zone_id, date_trunc('hour', ts) AS ts, count(*) AS sent, count(grid_solar_mw + grid_wind_mw) AS complete
    FROM normalize_production
    GROUP BY 1, 2
)
SELECT zone_id, ts::DATE AS day, count(readings + sent) AS matched_hours,
       count(*) FILTER (sent IS NULL) AS load_only_hours, count(*) FILTER (readings IS NULL) AS production_only_hours,
       count(readings) FILTER (sent > 1) AS fanned_hours,
       coalesce(sum(sent) FILTER (readings > 0), 0)::BIGINT AS joined_rows,
       coalesce(sum(complete) FILTER (readings > 0), 0)::BIGINT AS balance_rows
FROM hourly_load
FULL JOIN produced USING (zone_id, ts)
GROUP BY 1, 2
