-- uses: record_fields
SELECT feed, name AS column_name, json_type, count(*) AS value_count, count(DISTINCT zone_id) AS zones,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM record_fields
GROUP BY 1, 2, 3
