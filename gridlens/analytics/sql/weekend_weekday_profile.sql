-- uses: balanced_hours
SELECT zone_id, hour(ts)::INT AS hour_utc,
       count(*) FILTER (isodow(ts) < 6) AS weekday_hours, count(*) FILTER (isodow(ts) >= 6) AS weekend_hours,
       avg(net_demand_mw) FILTER (isodow(ts) < 6) AS weekday_net_mw,
       avg(net_demand_mw) FILTER (isodow(ts) >= 6) AS weekend_net_mw,
       avg(coverage) FILTER (isodow(ts) < 6) AS weekday_score,
       avg(coverage) FILTER (isodow(ts) >= 6) AS weekend_score,
       weekday_net_mw - weekend_net_mw AS weekend_saving_mw
FROM balanced_hours
GROUP BY 1, 2
