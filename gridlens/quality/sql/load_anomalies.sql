-- uses: valid_readings
WITH centred AS (
    SELECT zone_id, ts, load_mw, median(load_mw) OVER (PARTITION BY zone_id, hour(ts), isodow(ts) >= 6) AS median_mw
    FROM valid_readings
)
SELECT *, median(abs(load_mw - median_mw)) OVER (PARTITION BY zone_id, hour(ts), isodow(ts) >= 6) AS mad_mw,
       (load_mw - median_mw) / mad_mw AS deviation
FROM centred
QUALIFY mad_mw > 0 AND abs(load_mw - median_mw) > 6 * mad_mw
