WITH held AS (
    FROM listing_records
    QUALIFY row_no = max(row_no) OVER (PARTITION BY zone_id, feed, snapshot_date, auction_id)
),
newer AS (
    FROM held JOIN snapshots USING (zone_id, feed, snapshot_date) WHERE previous_date IS NOT NULL
),
older AS (
    SELECT held.* EXCLUDE (snapshot_date), s.snapshot_date, s.previous_date
    FROM held JOIN snapshots s ON s.zone_id = held.zone_id AND s.feed = held.feed AND s.previous_date = held.snapshot_date
)
SELECT zone_id, source, snapshot_date, auction_id, previous_date,
       CASE WHEN older.row_no IS NULL THEN 'appeared' WHEN newer.row_no IS NULL THEN 'vanished' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN older.organisation IS DISTINCT FROM newer.organisation THEN 'organisation' END,
           CASE WHEN older.location IS DISTINCT FROM newer.location THEN 'location' END,
           CASE WHEN older.deadline IS DISTINCT FROM newer.deadline THEN 'deadline' END,
           CASE WHEN older.reserve_price IS DISTINCT FROM newer.reserve_price THEN 'reserve_price' END,
           CASE WHEN older.emd IS DISTINCT FROM newer.emd THEN 'emd' END,
           CASE WHEN older.category IS DISTINCT FROM newer.category THEN 'category' END
       ) END AS changed_columns
FROM newer FULL JOIN older USING (zone_id, source, snapshot_date, previous_date, auction_id)
WHERE changed_columns IS DISTINCT FROM ''
