-- uses: ingest_grid_feeds, municipal_production, district_meters, apartment_meters, hourly_radiation
-- uses: normalize_wind, energy_balance, daily_buy_advice
SELECT 'ingest_grid_feeds' AS dataset, count(*) AS row_count, count(DISTINCT zone_id) AS entity_count,
       min(ts)::DATE AS first_day, max(ts)::DATE AS last_day
FROM ingest_grid_feeds
UNION ALL
SELECT 'municipal_production', count(*), count(DISTINCT zone_id), min(ts)::DATE, max(ts)::DATE
FROM municipal_production
UNION ALL
SELECT 'district_meters', count(*), count(DISTINCT site_id), min(ts)::DATE, max(ts)::DATE FROM district_meters
UNION ALL
SELECT 'apartment_meters', count(*), count(DISTINCT site_id), min(ts)::DATE, max(ts)::DATE FROM apartment_meters
UNION ALL
SELECT 'hourly_load', count(*), count(DISTINCT zone_id), min(ts)::DATE, max(ts)::DATE FROM hourly_load
UNION ALL
SELECT 'hourly_radiation', count(*), count(DISTINCT zone_id), min(ts)::DATE, max(ts)::DATE FROM hourly_radiation
UNION ALL
SELECT 'normalize_production', count(*), count(DISTINCT zone_id), min(ts)::DATE, max(ts)::DATE
FROM normalize_production
UNION ALL
SELECT 'normalize_wind', count(*), count(DISTINCT zone_id), min(ts)::DATE, max(ts)::DATE FROM normalize_wind
UNION ALL
SELECT 'energy_balance', count(*), count(DISTINCT zone_id), min(ts)::DATE, max(ts)::DATE FROM energy_balance
UNION ALL
SELECT 'daily_buy_advice', count(*), count(DISTINCT zone_id), min(day), max(day) FROM daily_buy_advice
