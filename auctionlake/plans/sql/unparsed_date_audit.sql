SELECT zone_id, feed, snapshot_date, count(*) AS record_count, count(*) - count(deadline_text) AS missing_count,
       count(deadline_text) - count(deadline) AS unreadable_count, count(deadline) < count(*) AS warning,
       min(deadline_text) FILTER (deadline IS NULL) AS least_unreadable
FROM unified GROUP BY zone_id, feed, snapshot_date
