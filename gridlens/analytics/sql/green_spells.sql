-- uses: balanced_hours
WITH green AS (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY ts)) AS spell
    FROM balanced_hours
    WHERE band = 'green'
)
SELECT zone_id, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts, count(*) AS hours,
       min(net_demand_mw) AS min_net_demand_mw, avg(net_demand_mw) AS avg_net_demand_mw
FROM green
GROUP BY zone_id, spell
