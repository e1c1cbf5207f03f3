-- uses: parsed_readings
WITH judged AS (
    SELECT zone_id, received_at::DATE AS received_day,
           CASE WHEN ts IS NULL THEN 'unreadable_time'
                WHEN load_mw IS NULL THEN 'missing_load'
                WHEN load_mw < 0 THEN 'negative_load'
                WHEN row_number() OVER (PARTITION BY zone_id, ts, load_mw, received_at) > 1 THEN 'repeat'
                ELSE 'accepted' END AS verdict
    FROM parsed_readings
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
