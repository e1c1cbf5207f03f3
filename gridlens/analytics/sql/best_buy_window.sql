-- uses: balanced_hours
WITH days AS (
    SELECT zone_id, ts::DATE AS day, avg(net_demand_mw) AS day_net_mw FROM balanced_hours GROUP BY 1, 2
), windows AS (
    SELECT a.zone_id, a.ts::DATE AS day, a.ts AS start_ts,
           (a.net_demand_mw + b.net_demand_mw + c.net_demand_mw) / 3 AS window_net_mw
    FROM balanced_hours AS a
    JOIN balanced_hours AS b ON b.zone_id = a.zone_id AND b.ts = a.ts + INTERVAL 1 HOUR
    JOIN balanced_hours AS c ON c.zone_id = a.zone_id AND c.ts = a.ts + INTERVAL 2 HOUR
)
SELECT * FROM windows JOIN days USING (zone_id, day)
QUALIFY row_number() OVER (PARTITION BY zone_id, day ORDER BY window_net_mw, start_ts) = 1
