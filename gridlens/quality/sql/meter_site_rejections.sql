-- uses: current_meter_files
WITH expected AS (
    SELECT DISTINCT site_id, unnest(['2021_district_15min.csv', '2021_apartments_15min.csv',
                                     '2022_district_15min.csv', '2022_apartments_15min.csv']) AS file_name
    FROM current_meter_files
), malformed AS (
    SELECT site_id, file_name, list_filter(header, lambda h, i:
               i = list_position(header, h) AND list_contains(meters, h)
               AND NOT regexp_full_match(h, if(year = 2021, '\d{1,9}', '\d{1,9}\.\d{1,9}'))) AS invalid
    FROM current_meter_files
    WHERE kind = 'apartments'
)
SELECT site_id, file_name, 'absent_file' AS fault, NULL::VARCHAR AS headers
FROM expected ANTI JOIN current_meter_files USING (site_id, file_name)
UNION ALL
SELECT site_id, file_name, 'missing_headers', array_to_string(missing, ',') FROM current_meter_files WHERE missing <> []
UNION ALL
SELECT site_id, file_name, 'invalid_headers', array_to_string(invalid, ',') FROM malformed WHERE invalid <> []
