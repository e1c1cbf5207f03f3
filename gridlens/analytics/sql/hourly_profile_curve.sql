-- uses: hour_of_day_profile
SELECT zone_id, TIMESTAMP '2024-01-01' + to_hours(hour_utc) AS ts, correlation, buy_score FROM hour_of_day_profile
