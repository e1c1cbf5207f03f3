-- uses: record_fields
SELECT response_id, record_no, zone_id, feed, ts,
       max(text) FILTER (name = 'resolutioncode' AND json_type = 'string') AS resolutioncode,
       max(number) FILTER (name = 'totalload') AS totalload,
       max(number) FILTER (name = 'measured') AS measured,
       max(number) FILTER (name = 'forecast_day_ahead') AS forecast_day_ahead,
       max(text) FILTER (name = 'meta_area_name' AND json_type = 'string') AS meta_area_name
FROM record_fields
WHERE feed IN ('total_load', 'wind_power', 'solar_pv') AND ts::DATE BETWEEN '2024-01-01' AND '2026-03-31'
GROUP BY ALL
