-- uses: record_fields
WITH fields AS (
    SELECT *, list_position(['eliagridload', 'totalload', 'total_load', 'load'], name) AS trust
    FROM record_fields
    WHERE feed = 'total_load' AND ts::DATE BETWEEN '2024-01-01' AND '2026-03-31'
), chosen AS (
    SELECT zone_id, first(name ORDER BY trust NULLS LAST, response_id, record_no, field_order) AS name
    FROM fields
    WHERE trust IS NOT NULL
       OR (json_type = 'number' AND name NOT IN ('datetime', 'resolutioncode') AND name NOT LIKE '%forecast%')
    GROUP BY zone_id
)
SELECT zone_id, date_trunc('hour', ts) AS ts, name AS load_column, avg(number) AS load_mw, count(*) AS readings
FROM fields
JOIN chosen USING (zone_id, name)
WHERE number IS NOT NULL
GROUP BY 1, 2, 3
