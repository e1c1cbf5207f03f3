-- uses: radiation_rejections
WITH entries AS (
    SELECT zone_id, fetched_at, response_id, generate_subscripts(hourly.time, 1) AS list_position,
           unnest(hourly.time) AS time_text, unnest(hourly.shortwave_radiation) AS shortwave,
           unnest(hourly.direct_radiation) AS direct, unnest(hourly.diffuse_radiation) AS diffuse
    FROM radiation_responses ANTI JOIN radiation_rejections USING (response_id)
), timed AS (
    SELECT *, <<instant time_text>> AS ts FROM entries
)
SELECT zone_id, ts, <<finite shortwave>> AS global_wm2, <<finite direct>> AS direct_wm2,
       <<finite diffuse>> AS diffuse_wm2
FROM timed
WHERE ts::DATE BETWEEN '2024-01-01' AND '2026-03-31'
QUALIFY row_number() OVER (
    PARTITION BY zone_id, ts ORDER BY fetched_at DESC, response_id DESC, list_position DESC
) = 1
