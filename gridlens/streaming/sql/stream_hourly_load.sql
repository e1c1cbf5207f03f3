-- uses: valid_readings
SELECT zone_id, date_trunc('hour', ts) AS ts, avg(load_mw) AS load_mw, max(load_mw) AS peak_mw, count(*) AS readings
FROM valid_readings
GROUP BY 1, 2
