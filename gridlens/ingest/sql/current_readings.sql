-- uses: valid_readings
SELECT zone_id, ts, load_mw, received_at
FROM valid_readings
QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY received_at DESC, load_mw DESC) = 1
