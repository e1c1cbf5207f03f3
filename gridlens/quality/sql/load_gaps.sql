-- uses: hourly_load
SELECT zone_id, lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) + INTERVAL 1 HOUR AS gap_start, ts AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM hourly_load
QUALIFY missing_hours > 0
