-- uses: hourly_radiation
SELECT * FROM hourly_radiation WHERE ts BETWEEN '2026-01-01' AND '2026-04-01'
