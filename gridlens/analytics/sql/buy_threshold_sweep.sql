-- uses: daily_coverage
WITH judged AS (
    SELECT *, ratio >= threshold_pct / 100 AS buys
    FROM (SELECT zone_id, day, ratio, unnest(range(10, 61, 5))::INT AS threshold_pct FROM daily_coverage)
    WHERE ratio IS NOT NULL
), streaks AS (
    SELECT *, day - (row_number() OVER (PARTITION BY zone_id, threshold_pct, buys ORDER BY day))::INT AS streak
    FROM judged
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id, threshold_pct, buys, streak) AS length FROM streaks
)
SELECT zone_id, threshold_pct, count(*) AS days, count(*) FILTER (buys) AS buy_days,
       avg(ratio) FILTER (buys) AS avg_buy_ratio, coalesce(max(length) FILTER (NOT buys), 0) AS longest_wait
FROM measured
GROUP BY 1, 2
