-- uses: meter_readings
SELECT site_id, apartment, tariff, ts::DATE AS day, count(*) AS quarters, sum(power_kw) * 0.25 AS energy_kwh,
       max(power_kw) AS peak_kw,
       sum(power_kw) / nullif(sum(sum(power_kw)) OVER (PARTITION BY site_id, apartment, day), 0) AS tariff_share
FROM meter_readings
GROUP BY 1, 2, 3, 4
