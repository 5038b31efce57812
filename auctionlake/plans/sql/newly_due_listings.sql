WITH yesterday AS (
    SELECT zone_id, source, auction_id,
           count(*) FILTER (deadline::DATE - DATE '2025-06-16' BETWEEN 0 AND 7) > 0 AS was_due
    FROM listing_records
    JOIN (
        SELECT zone_id, feed, max(snapshot_date) AS snapshot_date
        FROM feed_snapshots WHERE snapshot_date <= DATE '2025-06-16' GROUP BY zone_id, feed
    ) USING (zone_id, feed, snapshot_date)
    GROUP BY zone_id, source, auction_id
)
SELECT zone_id, source, auction_id, min(deadline) AS deadline, min(days_until_submission) AS days_until_submission,
       CASE WHEN was_due IS NULL THEN 'new' ELSE 'came_due' END AS reason
FROM combined LEFT JOIN yesterday USING (zone_id, source, auction_id)
WHERE feed <> 'ibbi' AND auction_id <> '-' AND days_until_submission BETWEEN 0 AND 7 AND was_due IS NOT TRUE
GROUP BY zone_id, source, auction_id, was_due
