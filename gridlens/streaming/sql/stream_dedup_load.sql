-- uses: valid_readings
SELECT DISTINCT zone_id, ts, load_mw FROM valid_readings WHERE received_at <= ts + INTERVAL 2 HOUR
