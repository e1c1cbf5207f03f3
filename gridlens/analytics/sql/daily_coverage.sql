-- uses: hour_pairs
SELECT zone_id, ts::DATE AS day, count(*) AS pairs, avg(load_mw) AS avg_load_mw,
       avg(production_mw) AS avg_production_mw, avg_production_mw / nullif(avg_load_mw, 0) AS ratio,
       CASE WHEN ratio >= 0.30 THEN 1 ELSE 0 END AS buy
FROM hour_pairs
GROUP BY 1, 2
