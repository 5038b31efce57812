SELECT zone_id, count(*) FILTER (days_until_submission BETWEEN 0 AND 7) AS match_count,
       'Auction Alerts - Upcoming Deadlines (2025-06-17)' AS subject,
       CASE WHEN match_count = 0 THEN 'No auctions with submission deadlines between 0 and 7 days. No CSV file attached.'
            ELSE 'Found ' || match_count || ' auctions with submission deadlines between 0 and 7 days.'
                 || chr(10) || chr(10) || 'Full details are attached in the CSV file.' END AS body,
       match_count > 0 AS has_attachment
FROM zones LEFT JOIN combined USING (zone_id) GROUP BY zone_id
