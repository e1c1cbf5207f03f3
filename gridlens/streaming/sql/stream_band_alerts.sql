-- uses: balanced_hours
SELECT later.zone_id, later.ts, earlier.band AS from_band, later.band AS to_band, later.net_demand_mw
FROM balanced_hours AS later
JOIN balanced_hours AS earlier ON earlier.zone_id = later.zone_id AND earlier.ts = later.ts - INTERVAL 1 HOUR
WHERE earlier.band <> later.band
