-- uses: load_gaps
WITH short_gaps AS (
    SELECT *, unnest(range(missing_hours)) AS step FROM load_gaps WHERE missing_hours <= 6
)
SELECT zone_id, ts, load_mw, false AS filled FROM hourly_load
UNION ALL
SELECT g.zone_id, gap_start + to_hours(step),
       earlier.load_mw + (later.load_mw - earlier.load_mw) * (step + 1) / (missing_hours + 1), true
FROM short_gaps AS g
JOIN hourly_load AS earlier ON earlier.zone_id = g.zone_id AND earlier.ts = gap_start - INTERVAL 1 HOUR
JOIN hourly_load AS later ON later.zone_id = g.zone_id AND later.ts = gap_end
