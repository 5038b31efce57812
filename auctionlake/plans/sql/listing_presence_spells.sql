WITH shown AS (
    SELECT DISTINCT zone_id, feed, source, auction_id, snapshot_date, previous_date
    FROM listing_records JOIN snapshots USING (zone_id, feed, snapshot_date)
),
marked AS (
    SELECT *, coalesce(previous_date <> lag(snapshot_date) OVER by_date, true) AS starts
    FROM shown WINDOW by_date AS (PARTITION BY zone_id, feed, auction_id ORDER BY snapshot_date)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY zone_id, feed, auction_id ORDER BY snapshot_date)::INT AS spell_no
    FROM marked
)
SELECT zone_id, source, auction_id, spell_no, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshot_count, max(snapshot_date) = max(newest) AS still_shown
FROM numbered JOIN (SELECT zone_id, feed, max(snapshot_date) AS newest FROM snapshots GROUP BY ALL) USING (zone_id, feed)
GROUP BY zone_id, source, auction_id, spell_no
