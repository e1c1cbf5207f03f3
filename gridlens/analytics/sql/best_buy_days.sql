-- uses: balanced_hours
WITH whole_days AS (
    SELECT zone_id, ts::DATE AS day, avg(load_mw) AS avg_load_mw, avg(production_mw) AS avg_production_mw,
           avg(net_demand_mw) AS avg_net_demand_mw
    FROM balanced_hours
    GROUP BY 1, 2
    HAVING count(*) = 24
)
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY avg_net_demand_mw, day))::INT AS place,
       * EXCLUDE (zone_id)
FROM whole_days
QUALIFY place <= 10
