-- uses: daily_coverage
SELECT * FROM daily_coverage
