-- uses: parsed_readings
WITH paced AS (
    SELECT *, ts IS NOT NULL AND load_mw IS NOT NULL AS is_valid,
           received_at > lag(received_at) OVER (PARTITION BY zone_id ORDER BY received_at) + INTERVAL 90 MINUTE
               AS after_silence
    FROM parsed_readings
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY zone_id ORDER BY received_at) AS session_no FROM paced
)
SELECT zone_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS row_count,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND received_at > ts + INTERVAL 2 HOUR) AS late_rows
FROM numbered
GROUP BY zone_id, session_no
