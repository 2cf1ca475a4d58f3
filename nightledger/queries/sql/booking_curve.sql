-- uses: daily_rows
SELECT city, lead_week, count(DISTINCT snapshot) AS snapshots, sum(d.total)::BIGINT AS total,
       sum(d.booked)::BIGINT AS booked, sum(d.booked) / sum(d.total) AS booked_share
FROM (SELECT *, ((date - min(date) OVER (PARTITION BY city, snapshot)) // 7)::INT AS lead_week
      FROM daily_rows) d
GROUP BY ALL
