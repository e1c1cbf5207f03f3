-- uses: district_meters
WITH instants AS (
    SELECT site_id, year, component[:-4] AS component, ts, avg(kw) AS kw
    FROM district_meters UNPIVOT (
        kw FOR component IN (heat_network_kw, heat_pump_kw, water_treatment_kw, vacuum_kw, chargers_kw, other_kw)
    )
    GROUP BY 1, 2, 3, 4
), years AS (
    SELECT site_id, year, component, avg(kw) AS avg_kw, sum(kw) * 0.25 AS energy_kwh FROM instants GROUP BY 1, 2, 3
)
SELECT y.*, y.energy_kwh / nullif(sum(y.energy_kwh) OVER (PARTITION BY y.site_id, y.year), 0) AS share,
       y.avg_kw / nullif(earlier.avg_kw, 0) AS ratio_to_2021
FROM years AS y
LEFT JOIN years AS earlier
    ON earlier.site_id = y.site_id AND earlier.component = y.component AND earlier.year = y.year - 1
