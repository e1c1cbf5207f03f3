-- uses: apartment_meters
SELECT site_id, apartment, tariff, ts, avg(power_kw) AS power_kw
FROM apartment_meters
WHERE power_kw IS NOT NULL
GROUP BY ALL
