-- uses: municipal_production
SELECT zone_id, feed, file_day, code, municipality, count(*) AS row_count, avg(power_mw) AS avg_power_mw,
       max(power_mw) AS max_power_mw
FROM municipal_production
WHERE code IS NOT NULL
GROUP BY ALL
