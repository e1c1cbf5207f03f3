-- uses: capacity_snapshots
WITH changes AS (
    SELECT *, row_number() OVER in_time AS snapshot_no, count(*) OVER (PARTITION BY zone_id, feed, code) AS total
    FROM capacity_snapshots
    WINDOW in_time AS (PARTITION BY zone_id, feed, code ORDER BY ts)
    QUALIFY capacity_mw IS DISTINCT FROM lag(capacity_mw) OVER in_time
)
SELECT zone_id, feed, code, ts AS valid_from, lead(ts) OVER periods AS valid_to, capacity_mw,
       coalesce(lead(snapshot_no) OVER periods, total + 1) - snapshot_no AS snapshots
FROM changes
WINDOW periods AS (PARTITION BY zone_id, feed, code ORDER BY ts)
