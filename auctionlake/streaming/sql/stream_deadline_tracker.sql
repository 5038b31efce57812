SELECT auction_id,
       first(deadline ORDER BY snapshot_date, zone_id, row_no) AS first_deadline,
       last(deadline ORDER BY snapshot_date, zone_id, row_no) AS current_deadline,
       max(snapshot_date) AS last_seen, count(DISTINCT deadline) AS deadline_count,
       (current_deadline::DATE - first_deadline::DATE)::INT AS shift_days
FROM listing_records WHERE feed = 'web3' AND deadline IS NOT NULL GROUP BY auction_id
