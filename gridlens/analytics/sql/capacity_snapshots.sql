-- uses: municipal_production
SELECT zone_id, feed, code, ts, max(power_mw) AS capacity_mw
FROM municipal_production
WHERE feed LIKE 'capacity%' AND code IS NOT NULL AND power_mw IS NOT NULL
GROUP BY ALL
