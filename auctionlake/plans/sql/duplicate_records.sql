SELECT zone_id, feed, snapshot_date, auction_id, count(*) AS copies, count(DISTINCT fields) AS variants,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(DISTINCT deadline) > 1 AS deadline_conflict
FROM listing_records GROUP BY zone_id, feed, snapshot_date, auction_id HAVING copies > 1
