-- uses: rated_listings, calendar_rows
SELECT l.city, l.snapshot, threshold_pct, count(*) FILTER (passes) AS listings,
       coalesce(sum(offered) FILTER (passes), 0)::BIGINT AS open_nights,
       coalesce(sum(offered * accommodates) FILTER (passes), 0)::BIGINT AS guest_nights
FROM (SELECT *, response_value >= threshold_pct / 100 AND rating_value >= threshold_pct / 100
                    AS passes
      FROM (SELECT *, unnest([50, 70, 80, 85, 90, 95, 100]) AS threshold_pct
            FROM rated_listings)) l
LEFT JOIN (SELECT city, snapshot, listing_id, count(date) AS offered
           FROM calendar_rows
           WHERE available = 't'
           GROUP BY ALL) c
  ON c.city = l.city AND c.snapshot = l.snapshot AND c.listing_id IS NOT DISTINCT FROM l.id
GROUP BY ALL
