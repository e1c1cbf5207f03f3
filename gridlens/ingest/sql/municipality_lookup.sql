-- uses: scan_csv_mixed_encoding
WITH coded AS (
    SELECT *, <<whole code_text>> AS code, nullif(<<trimmed name_text>>, '') AS name FROM scan_csv_mixed_encoding
)
SELECT code, first(name ORDER BY file_name, line_no) AS municipality, count(*) AS line_count
FROM coded
WHERE code IS NOT NULL
GROUP BY code
