-- uses: hourly_load
SELECT zone_id, ts, load_mw * 1e6 AS load_w FROM hourly_load WHERE ts BETWEEN '2026-01-01' AND '2026-04-01'
