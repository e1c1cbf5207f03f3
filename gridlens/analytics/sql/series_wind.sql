-- uses: normalize_wind
SELECT * FROM normalize_wind WHERE ts BETWEEN '2026-01-01' AND '2026-04-01'
