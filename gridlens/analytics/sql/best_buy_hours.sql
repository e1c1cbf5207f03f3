-- uses: balanced_hours
WITH with_peak AS (
    SELECT *, max(net_demand_mw) OVER (PARTITION BY zone_id) AS highest FROM balanced_hours
)
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY net_demand_mw, ts))::INT AS place, ts,
       net_demand_mw, CASE WHEN highest > 0 THEN 100 - 100 * net_demand_mw / highest END AS score
FROM with_peak
QUALIFY place <= 24
