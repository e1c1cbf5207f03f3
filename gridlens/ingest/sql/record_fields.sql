-- uses: response_shapes
WITH RECURSIVE objects AS (
    SELECT response_id, list_filter(elements, lambda e: json_type(e) = 'OBJECT') AS records FROM response_shapes
), members AS (
    SELECT response_id, generate_subscripts(records, 1)::INT AS record_no, []::VARCHAR[] AS path,
           []::BIGINT[] AS field_order, unnest(records) AS content
    FROM objects
    UNION ALL
    SELECT response_id, record_no, list_append(path, unnest(json_keys(content))),
           list_append(field_order, generate_subscripts(json_keys(content), 1)),
           unnest(json_extract(content, '$.*'))
    FROM members
    WHERE json_type(content) = 'OBJECT'
), leaves AS (
    SELECT response_id, record_no, field_order, content ->> '$' AS text,
           translate(lower(array_to_string(path, '_')), '. ', '__') AS name,
           CASE json_type(content) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM members
    WHERE json_type(content) <> 'OBJECT'
)
SELECT leaves.*, zone_id, feed, <<utc fetched_at>> AS fetched_at,
       CASE WHEN json_type = 'number' THEN text::DOUBLE END AS number,
       max(CASE WHEN name = 'datetime' THEN <<instant text>> END) OVER (PARTITION BY response_id, record_no) AS ts
FROM leaves
JOIN grid_responses USING (response_id)
