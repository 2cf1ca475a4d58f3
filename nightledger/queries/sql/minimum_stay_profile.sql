SELECT *, total / sum(total) OVER (PARTITION BY city, snapshot) AS supply_share
FROM (SELECT city, snapshot,
             CASE WHEN minimum_nights >= 28 THEN 28 WHEN minimum_nights >= 7 THEN 7
                  WHEN minimum_nights >= 4 THEN 4 WHEN minimum_nights >= 2 THEN 2
                  WHEN minimum_nights = 1 THEN 1 END AS from_nights,
             count(*) AS total, count(*) FILTER (available IS DISTINCT FROM 't') AS booked,
             booked / total AS booked_share
      FROM calendar_nights
      WHERE date IS NOT NULL
      GROUP BY city, snapshot, from_nights)
