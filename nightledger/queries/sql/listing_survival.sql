SELECT city, age AS age_months,
       count(*) FILTER (life > age OR (life = age AND is_gone)) AS at_risk,
       count(*) FILTER (life = age AND is_gone) AS departed,
       product(1 - departed / at_risk) OVER (PARTITION BY city ORDER BY age) AS survival
FROM (SELECT city, date_diff('month', min(snapshot), max(snapshot)) AS life,
             max(snapshot) < max(latest) AS is_gone, unnest(range(life + 1))::INT AS age
      FROM (SELECT *, min(snapshot) OVER w AS earliest, max(snapshot) OVER w AS latest
            FROM listing_snapshots
            WHERE id IS NOT NULL
            WINDOW w AS (PARTITION BY city))
      GROUP BY city, id
      HAVING min(snapshot) > min(earliest))
GROUP BY city, age
HAVING at_risk > 0 AND bool_or(life = age)
