WITH measured AS (
    SELECT *, [len(hourly.time), len(hourly.shortwave_radiation), len(hourly.direct_radiation),
               len(hourly.diffuse_radiation)] AS lengths
    FROM radiation_responses
)
SELECT response_id, zone_id, <<utc fetched_at>> AS fetched_at,
       CASE WHEN list_count(lengths) < 4 THEN 'missing_list'
            WHEN list_min(lengths) < list_max(lengths) THEN 'unequal_lists' END AS fault
FROM measured
WHERE fault IS NOT NULL
