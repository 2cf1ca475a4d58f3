-- uses: attach_daily_mean
SELECT * EXCLUDE (above_mean) FROM attach_daily_mean WHERE above_mean
