-- uses: current_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts)
              - row_number() OVER (PARTITION BY zone_id, load_mw ORDER BY ts) AS run
    FROM current_readings
)
SELECT zone_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, load_mw
FROM numbered
GROUP BY zone_id, load_mw, run
HAVING count(*) >= 4
