-- uses: valid_readings
SELECT zone_id, time_bucket(INTERVAL 6 HOUR, ts) AS bucket_start, count(*) AS readings,
       first(load_mw ORDER BY ts, load_mw DESC) AS first_mw, first(load_mw ORDER BY ts DESC, load_mw DESC) AS last_mw,
       min(load_mw) AS min_mw, first(ts ORDER BY load_mw, ts) AS min_ts,
       max(load_mw) AS max_mw, first(ts ORDER BY load_mw DESC, ts) AS max_ts
FROM valid_readings
GROUP BY 1, 2
