-- uses: hour_pairs
SELECT zone_id, ts, load_mw * 1e6 AS load_w, production_mw * 1e6 AS production_w
FROM hour_pairs
WHERE ts BETWEEN '2026-01-01' AND '2026-04-01'
