-- uses: municipal_cells
SELECT zone_id, feed, outcome, count(*) AS row_count, count(DISTINCT code) AS codes,
       count(*) - count(power_mw) AS null_values
FROM municipal_cells
GROUP BY 1, 2, 3
