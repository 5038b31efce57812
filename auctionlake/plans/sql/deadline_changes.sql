WITH daily AS (
    SELECT source, auction_id, snapshot_date,
           lag(max(deadline)) OVER (PARTITION BY source, auction_id ORDER BY snapshot_date) AS old_deadline,
           max(deadline) AS new_deadline
    FROM listing_records WHERE deadline IS NOT NULL GROUP BY source, auction_id, snapshot_date
)
SELECT *, CASE WHEN new_deadline > old_deadline THEN 'extended' ELSE 'advanced' END AS direction,
       (new_deadline::DATE - old_deadline::DATE)::INT AS shift_days,
       (old_deadline::DATE - snapshot_date)::INT AS notice_days
FROM daily WHERE old_deadline <> new_deadline
