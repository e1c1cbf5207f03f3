WITH read_as_bytes AS (
    SELECT file_name, try(decode(csv_bytes)) AS utf8,
           list_transform(regexp_extract_all(hex(csv_bytes), '..'), lambda pair: ('0x' || pair)::INT) AS bytes
    FROM register_files
    WHERE csv_bytes IS NOT NULL
), detected AS (
    SELECT *, CASE WHEN utf8 IS NOT NULL THEN 'utf-8'
                   WHEN list_has_any(bytes, [129, 141, 143, 144, 157]) THEN 'latin-1'
                   ELSE 'cp1252' END AS encoding
    FROM read_as_bytes
), texts AS (
    -- The literal holds the Windows-1252 characters of the bytes 128 to 159.
    SELECT file_name, encoding, coalesce(utf8, array_to_string(list_transform(bytes, lambda b:
               CASE WHEN encoding = 'cp1252' AND b BETWEEN 128 AND 159
                    THEN '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[b - 127] ELSE chr(b) END), '')) AS csv_text
    FROM detected
), split AS (
    SELECT file_name, encoding, <<lines csv_text>> AS lines FROM texts
), cells AS (
    SELECT file_name, encoding, list_transform(string_split(lines[1], '|'), lambda h: <<trimmed h>>) AS header,
           generate_subscripts(lines[2:], 1)::INT AS line_no, string_split(unnest(lines[2:]), '|') AS cells
    FROM split
)
SELECT file_name, line_no, encoding,
       nullif(cells[list_position(header, 'Code NIS')], '') AS code_text,
       nullif(cells[list_position(header, 'Administratieve eenheden')], '') AS name_text
FROM cells
