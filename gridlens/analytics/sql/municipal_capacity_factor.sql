-- uses: capacity_snapshots
SELECT o.zone_id, o.feed, o.code, date_trunc('month', o.ts)::DATE AS month_start, municipality,
       count(*) AS readings, avg(power_mw) AS avg_power_mw, avg(capacity_mw) AS avg_capacity_mw,
       avg_power_mw / avg_capacity_mw AS capacity_factor
FROM municipal_production AS o
ASOF JOIN capacity_snapshots AS c
    ON c.zone_id = o.zone_id AND c.code = o.code AND c.feed = 'capacity_' || o.feed AND c.ts <= o.ts
WHERE power_mw IS NOT NULL AND capacity_mw > 0
GROUP BY 1, 2, 3, 4, 5
