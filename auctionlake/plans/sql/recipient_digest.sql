SELECT lower(named) AS address, count(DISTINCT subscription_id) AS subscription_count,
       count(DISTINCT s.zone_id) AS zone_count,
       count(DISTINCT (c.zone_id, source, row_no)) FILTER (row_no IS NOT NULL) AS match_count,
       min(deadline) AS next_deadline
FROM (SELECT *, unnest(addresses) AS named FROM checked_subscriptions WHERE reason IS NULL) s
LEFT JOIN combined c ON c.zone_id = s.zone_id AND days_until_submission BETWEEN 0 AND days_threshold
GROUP BY address
