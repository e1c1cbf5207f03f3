SELECT * REPLACE (<<utc received_at>> AS received_at), <<instant datetime>> AS ts, <<finite totalload>> AS load_mw
FROM grid_load
