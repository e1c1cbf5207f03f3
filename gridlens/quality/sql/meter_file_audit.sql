-- uses: current_meter_files
SELECT site_id, file_name,
       CASE delimiter WHEN ';' THEN 'semicolon' WHEN ',' THEN 'comma' WHEN '|' THEN 'pipe' ELSE 'tab' END AS delimiter,
       has_bom, len(header)::INT AS header_count, (len(header) - len(list_distinct(header)))::INT AS repeated_headers,
       len(meters)::INT AS meter_columns, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(lines) AS data_lines, site_complete
FROM current_meter_files
