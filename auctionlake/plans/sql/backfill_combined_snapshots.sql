WITH chosen AS (
    SELECT as_of, zone_id, feed, max(snapshot_date) AS snapshot_date
    FROM (SELECT unnest(generate_series(DATE '2025-05-10', DATE '2025-06-18', INTERVAL 1 DAY))::DATE AS as_of)
    JOIN feed_snapshots ON snapshot_date <= as_of AND arrived_at::DATE <= as_of
    GROUP BY as_of, zone_id, feed
)
SELECT as_of, zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source,
       (deadline::DATE - as_of)::INT AS days_until_submission
FROM unified JOIN chosen USING (zone_id, feed, snapshot_date)
