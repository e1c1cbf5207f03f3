WITH latest AS (
    SELECT site_id, file_name, file_name[:4]::INT AS year, split_part(file_name, '_', 2) AS kind,
           starts_with(csv_text, chr(65279)) AS has_bom, <<lines csv_text>> AS lines
    FROM meter_files
    WHERE csv_text IS NOT NULL AND regexp_full_match(file_name, '202[12]_(district|apartments)_15min\.csv')
    QUALIFY row_number() OVER (PARTITION BY site_id, file_name ORDER BY fetched_at DESC, file_id DESC) = 1
), counted AS (
    SELECT *, list_transform([';', ',', chr(9), '|'], lambda d: len(string_split(coalesce(lines[1], ''), d))) AS widths
    FROM latest
), delimited AS (
    SELECT *, [';', ',', chr(9), '|'][list_position(widths, list_max(widths))] AS delimiter FROM counted
), headed AS (
    SELECT *, coalesce(list_transform(string_split(lines[1], delimiter), lambda h: <<trimmed h>>), []) AS header,
           ['Warmtenet', 'Warmtepomp', 'Waterzuivering', 'Vacuum', 'Laadpalen', 'Overig'] AS components
    FROM delimited
)
SELECT site_id, file_name, year, kind, has_bom, delimiter, header, components, lines[2:] AS lines,
       list_filter(list_distinct(header), lambda h:
           CASE WHEN kind = 'district' THEN list_contains(components, h)
                WHEN year = 2021 THEN h <> 'Time'
                ELSE len(string_split(h, '.')) = 2 END) AS meters,
       list_filter(['Time'] || CASE WHEN kind = 'district' THEN components ELSE [] END,
                   lambda h: NOT list_contains(header, h)) AS missing,
       count(*) OVER (PARTITION BY site_id) = 4 AS site_complete
FROM headed
