-- uses: balanced_hours
SELECT zone_id, date_trunc('month', ts)::DATE AS month_start, band, count(*) AS hours,
       avg(net_demand_mw) AS avg_net_demand_mw,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id, month_start) AS share
FROM balanced_hours
GROUP BY 1, 2, 3
