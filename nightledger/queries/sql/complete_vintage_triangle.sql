-- uses: kept_vintages
SELECT v.city, v.stay_month, v.vintage, v.lead_months, v.booked,
       v.booked * coalesce(product(f.factor), 1) AS projected
FROM (SELECT * FROM kept_vintages QUALIFY vintage = max(vintage) OVER (PARTITION BY city)) v
LEFT JOIN (SELECT far.city, far.lead_months,
                  sum(near.booked) / nullif(sum(far.booked), 0) AS factor
           FROM kept_vintages far
           JOIN kept_vintages near
             ON near.city = far.city AND near.stay_month = far.stay_month
            AND near.lead_months = far.lead_months - 1
           GROUP BY ALL) f
  ON f.city = v.city AND f.lead_months BETWEEN 2 AND v.lead_months
WHERE v.lead_months >= 1
GROUP BY v.city, v.stay_month, v.vintage, v.lead_months, v.booked
