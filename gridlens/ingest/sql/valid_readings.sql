-- uses: parsed_readings
SELECT * FROM parsed_readings WHERE ts IS NOT NULL AND load_mw IS NOT NULL
