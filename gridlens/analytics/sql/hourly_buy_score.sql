-- uses: hour_of_day_profile
SELECT zone_id, hour_utc, round_even(mean_load * 1e6, 0) AS avg_load_w,
       round_even(mean_production * 1e6, 0) AS avg_production_w,
       round_even(mean_net_demand * 1e6, 0) AS avg_net_demand_w,
       round(correlation, 3) AS correlation, buy_score, CASE WHEN buy_score >= 0.3 THEN 1 ELSE 0 END AS buy,
       CASE WHEN buy_score >= 0.3 THEN 'green' WHEN buy_score >= 0.2 THEN 'yellow'
            WHEN buy_score < 0.2 THEN 'red' END AS score_band,
       CASE WHEN mean_net_demand < 6000 THEN 'green' WHEN mean_net_demand < 7000 THEN 'yellow'
            ELSE 'red' END AS demand_band
FROM hour_of_day_profile
