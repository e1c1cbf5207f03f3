-- uses: record_fields
WITH timed AS (
    SELECT response_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT record_no) FILTER (ts::DATE BETWEEN '2024-01-01' AND '2026-03-31') AS kept
    FROM record_fields
    GROUP BY response_id
)
SELECT response_id, zone_id, feed, shape,
       len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) AS record_count,
       coalesce(kept, 0) AS in_window, first_ts, last_ts
FROM response_shapes
LEFT JOIN timed USING (response_id)
