-- uses: daily_rows
SELECT city, snapshot, date, booked / total AS booked_share,
       sum(booked) OVER week / sum(total) OVER week AS share_7,
       sum(booked) OVER weeks / sum(total) OVER weeks AS share_28
FROM daily_rows
WINDOW week AS (PARTITION BY city, snapshot ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       weeks AS (PARTITION BY city, snapshot ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)
