-- uses: energy_balance
SELECT zone_id, ts, load_mw, production_mw, net_demand_mw FROM energy_balance
