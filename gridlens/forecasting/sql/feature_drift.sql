-- uses: feature_table
WITH measured AS (
    SELECT zone_id, ts >= '2026-03-18' AS is_recent, unnest(['global_wm2', 'wind_kmh']) AS feature,
           unnest([round(global_wm2, 6) / 100, round(wind_kmh, 6) / 5]) AS in_widths
    FROM feature_table
), counts AS (
    SELECT zone_id, feature, least(greatest(floor(in_widths), 0), 9) AS bin,
           count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS recent
    FROM measured
    WHERE in_widths IS NOT NULL
    GROUP BY 1, 2, 3
), all_bins AS (
    SELECT zone_id, feature, sum(earlier)::BIGINT AS reference_hours, sum(recent)::BIGINT AS recent_hours,
           unnest(range(10)) AS bin
    FROM counts
    GROUP BY 1, 2
), shares AS (
    SELECT *, (coalesce(earlier, 0) + 1) / (reference_hours + 10) AS earlier_share,
           (coalesce(recent, 0) + 1) / (recent_hours + 10) AS recent_share
    FROM all_bins
    LEFT JOIN counts USING (zone_id, feature, bin)
    WHERE reference_hours > 0 AND recent_hours > 0
)
SELECT zone_id, feature, reference_hours, recent_hours,
       sum((recent_share - earlier_share) * ln(recent_share / earlier_share)) AS psi, psi >= 0.25 AS retrain
FROM shares
GROUP BY 1, 2, 3, 4
