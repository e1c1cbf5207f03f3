-- uses: daily_fetches
SELECT * EXCLUDE (csv_text), <<lines csv_text>> AS lines
FROM daily_fetches
WHERE csv_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, file_name ORDER BY fetched_at DESC, file_id DESC) = 1
