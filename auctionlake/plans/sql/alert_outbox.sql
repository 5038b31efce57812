SELECT subscription_id, zone_id, sender, array_to_string(addresses, ',') AS recipients,
       count(*) FILTER (days_until_submission BETWEEN 0 AND days_threshold) AS match_count,
       'Auction Alerts - Upcoming Deadlines (2025-06-17)' AS subject,
       CASE WHEN match_count = 0
            THEN 'No auctions with submission deadlines between 0 and ' || days_threshold
                 || ' days. No CSV file attached.'
            ELSE 'Found ' || match_count || ' auctions with submission deadlines between 0 and ' || days_threshold
                 || ' days.' || chr(10) || chr(10) || 'Full details are attached in the CSV file.' END AS body,
       match_count > 0 AS has_attachment
FROM checked_subscriptions JOIN zones USING (zone_id) LEFT JOIN combined USING (zone_id)
WHERE reason IS NULL
GROUP BY subscription_id, zone_id, sender, addresses, days_threshold
