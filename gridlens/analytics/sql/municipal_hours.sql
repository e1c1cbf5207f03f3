-- uses: municipal_production
SELECT zone_id, feed, code, municipality, date_trunc('hour', ts) AS ts, avg(power_mw) AS power_mw
FROM municipal_production
WHERE feed IN ('solar', 'wind') AND code IS NOT NULL AND power_mw IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
