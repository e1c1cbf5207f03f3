-- uses: energy_balance
SELECT zone_id, ts, load_mw, avg(production_mw) AS production_mw, avg(net_demand_mw) AS net_demand_mw,
       avg(grid_solar_mw + regional_solar_mw) AS solar_mw, avg(grid_wind_mw + regional_wind_mw) AS wind_mw,
       avg(production_mw) / nullif(load_mw, 0) AS coverage,
       CASE WHEN avg(net_demand_mw) < 6000 THEN 'green' WHEN avg(net_demand_mw) < 7000 THEN 'yellow'
            ELSE 'red' END AS band
FROM energy_balance
GROUP BY zone_id, ts, load_mw
