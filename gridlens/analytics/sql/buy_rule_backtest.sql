-- uses: balanced_hours
WITH judged_hours AS (
    SELECT zone_id, ts, coverage >= 0.3 AS is_good, avg(coverage) OVER earlier >= 0.3 AS is_advised
    FROM balanced_hours
    WHERE load_mw <> 0
    WINDOW earlier AS (PARTITION BY zone_id, hour(ts) ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 7
)
SELECT zone_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS judged,
       count(*) FILTER (is_advised) AS advised, count(*) FILTER (is_good) AS good,
       count(*) FILTER (is_advised AND is_good) AS hits, hits / nullif(advised, 0) AS hit_rate
FROM judged_hours
GROUP BY 1, 2
