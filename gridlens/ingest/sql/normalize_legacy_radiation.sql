SELECT zone_id, <<instant date_text>> AS ts, <<finite radiation>> AS radiation
FROM radiation_legacy
WHERE ts IS NOT NULL
