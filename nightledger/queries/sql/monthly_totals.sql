-- uses: availability_counts
SELECT m.city, m.snapshot, m.stay_month::DATE AS stay_month, count(d.date) AS days,
       coalesce(sum(available), 0)::BIGINT AS available, coalesce(sum(booked), 0)::BIGINT AS booked,
       coalesce(sum(total), 0)::BIGINT AS total
FROM (SELECT city, snapshot,
             unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))
                 AS stay_month
      FROM availability_counts
      GROUP BY city, snapshot) m
LEFT JOIN availability_counts d
  ON d.city = m.city AND d.snapshot = m.snapshot AND date_trunc('month', d.date) = m.stay_month
GROUP BY ALL
