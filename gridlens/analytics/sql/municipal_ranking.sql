-- uses: municipal_hours
WITH monthly AS (
    SELECT zone_id, feed, date_trunc('month', ts)::DATE AS month_start, code, municipality,
           sum(power_mw) AS energy_mwh
    FROM municipal_hours
    GROUP BY ALL
)
SELECT zone_id, feed, month_start,
       (row_number() OVER (PARTITION BY zone_id, feed, month_start ORDER BY round(energy_mwh, 9) DESC, code))::INT
           AS place,
       code, municipality, energy_mwh,
       energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY zone_id, feed, month_start), 0) AS share
FROM monthly
QUALIFY place <= 5
