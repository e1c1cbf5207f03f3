-- uses: energy_balance
SELECT zone_id, hour(ts)::INT AS hour_utc, avg(load_mw) AS mean_load, avg(production_mw) AS mean_production,
       avg(net_demand_mw) AS mean_net_demand,
       CASE WHEN max(load_mw) - min(load_mw) > 1e-9 AND max(production_mw) - min(production_mw) > 1e-9
            THEN corr(load_mw, production_mw) END AS correlation,
       avg(production_mw / nullif(load_mw, 0)) AS buy_score
FROM energy_balance
GROUP BY 1, 2
