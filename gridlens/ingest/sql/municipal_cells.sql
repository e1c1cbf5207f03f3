-- uses: current_daily_files, municipality_lookup
WITH headers AS (
    SELECT file_id, generate_subscripts(string_split(lines[1], ','), 1) AS column_no,
           unnest(string_split(lines[1], ',')) AS header
    FROM current_daily_files
), codes AS (
    SELECT file_id, column_no, <<whole header>> AS code FROM headers WHERE column_no > 1
), split_lines AS (
    SELECT zone_id, feed, file_day, file_id, string_split(unnest(lines[2:]), ',') AS cells FROM current_daily_files
), timed AS (
    SELECT *, <<instant cells[1]>> AS ts FROM split_lines
)
SELECT zone_id, feed, file_day, ts, code, coalesce(municipality, code::VARCHAR) AS municipality,
       <<number cells[column_no]>> AS power_mw, file_id,
       CASE WHEN code IS NULL THEN 'no_code'
            WHEN municipality_lookup.municipality IS NULL THEN 'fallback'
            WHEN lower(municipality_lookup.municipality) = 'antwerpen' THEN 'excluded'
            ELSE 'named' END AS outcome
FROM timed
JOIN codes USING (file_id)
LEFT JOIN municipality_lookup USING (code)
WHERE ts IS NOT NULL
