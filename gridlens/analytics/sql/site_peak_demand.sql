-- uses: district_meters, meter_readings
WITH instants AS (
    SELECT *, ts::DATE AS day, district_kw + apartments_kw AS demand_kw
    FROM (SELECT site_id, ts, avg(total_kw) AS district_kw FROM district_meters GROUP BY ALL)
    JOIN (SELECT site_id, ts, sum(power_kw) AS apartments_kw FROM meter_readings GROUP BY ALL) USING (site_id, ts)
)
SELECT site_id, day, ts AS peak_ts, demand_kw AS peak_kw, district_kw, apartments_kw,
       avg(demand_kw) OVER (PARTITION BY site_id, day) AS avg_kw, avg_kw / nullif(demand_kw, 0) AS load_factor
FROM instants
QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY round(demand_kw, 9) DESC, ts) = 1
