SELECT zone_id, <<instant time_text>> AS ts,
       <<finite wind_model>> * 3.6 AS wind_model_kmh,
       <<finite wind_mast>> * 3.6 AS wind_mast_kmh,
       <<finite wind_city>> * 3.6 AS wind_city_kmh,
       <<finite wind_archive>> * 3.6 AS wind_archive_kmh
FROM wind_raw
WHERE ts IS NOT NULL
