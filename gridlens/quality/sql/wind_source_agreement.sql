-- uses: normalize_wind
WITH speeds AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start, unnest([1, 2, 3, 4]) AS source_no,
           unnest(['model', 'mast', 'city', 'archive']) AS source,
           unnest([avg(wind_model_kmh), avg(wind_mast_kmh), avg(wind_city_kmh), avg(wind_archive_kmh)]) AS kmh
    FROM normalize_wind
    GROUP BY 1, 2
)
SELECT zone_id, a.source AS source_a, b.source AS source_b, count(*) AS hours, avg(a.kmh) AS mean_a_kmh,
       avg(b.kmh) AS mean_b_kmh, avg(abs(a.kmh - b.kmh)) AS mae_kmh,
       CASE WHEN max(a.kmh) - min(a.kmh) > 1e-9 AND max(b.kmh) - min(b.kmh) > 1e-9
            THEN corr(a.kmh, b.kmh) END AS correlation
FROM speeds AS a
JOIN speeds AS b USING (zone_id, hour_start)
WHERE a.source_no < b.source_no AND a.kmh IS NOT NULL AND b.kmh IS NOT NULL
GROUP BY 1, 2, 3
