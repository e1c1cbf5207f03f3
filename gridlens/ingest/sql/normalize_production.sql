-- uses: received_production
SELECT * EXCLUDE (received_at) FROM received_production
