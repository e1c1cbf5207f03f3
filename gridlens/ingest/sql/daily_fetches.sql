SELECT *, replace(replace(file_name[:-14], 'realtime_', ''), 'installed_', '') AS feed,
       try_strptime(file_name[-12:-5], '%Y%m%d')::DATE AS file_day
FROM municipal_files
WHERE regexp_full_match(file_name, '(realtime|installed_capacity)_(solar|wind)_\d{8}\.csv')
  AND file_day BETWEEN '2024-01-01' AND '2026-03-31'
