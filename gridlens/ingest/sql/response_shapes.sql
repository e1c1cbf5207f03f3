WITH parsed AS (
    SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload END::JSON AS document FROM grid_responses
)
SELECT * EXCLUDE (document),
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(document) = 'ARRAY' THEN 'array'
            WHEN json_type(document, '$.results') = 'ARRAY' THEN 'envelope'
            WHEN json_type(document) = 'OBJECT' THEN 'object'
            ELSE 'invalid' END AS shape,
       CASE shape WHEN 'array' THEN json_extract(document, '$[*]')
                  WHEN 'envelope' THEN json_extract(document, '$.results[*]')
                  WHEN 'object' THEN [document]
                  ELSE [] END AS elements
FROM parsed
