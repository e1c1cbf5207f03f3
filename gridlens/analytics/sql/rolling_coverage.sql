-- uses: balanced_hours
SELECT zone_id, ts,
       count(*) OVER one_day AS hours_24h,
       sum(production_mw) OVER one_day / nullif(sum(load_mw) OVER one_day, 0) AS coverage_24h,
       count(*) OVER one_week AS hours_7d,
       sum(production_mw) OVER one_week / nullif(sum(load_mw) OVER one_week, 0) AS coverage_7d
FROM balanced_hours
WINDOW one_day AS (PARTITION BY zone_id ORDER BY ts RANGE INTERVAL 23 HOUR PRECEDING),
       one_week AS (PARTITION BY zone_id ORDER BY ts RANGE INTERVAL 167 HOUR PRECEDING)
