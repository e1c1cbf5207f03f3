-- uses: energy_balance
SELECT zone_id, ts, net_demand_mw * 1e6 AS net_demand_w,
       CASE WHEN net_demand_mw < 6000 THEN 'green' WHEN net_demand_mw < 7000 THEN 'yellow' ELSE 'red' END AS band
FROM energy_balance
WHERE ts BETWEEN '2026-01-01' AND '2026-04-01'
