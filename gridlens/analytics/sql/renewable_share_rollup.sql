-- uses: balanced_hours
SELECT ['zone_month', 'zone', 'month', 'all'][grouping(zone_id, month_start) + 1] AS level, zone_id, month_start,
       count(*) AS hours, sum(load_mw) AS load_mwh, sum(solar_mw) AS solar_mwh, sum(wind_mw) AS wind_mwh,
       (solar_mwh + wind_mwh) / nullif(load_mwh, 0) AS coverage
FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM balanced_hours)
GROUP BY CUBE (zone_id, month_start)
HAVING count(*) > 0
