SELECT source, auction_id, zone_id, organisation, location, deadline, reserve_price, emd, category,
       first_seen, snapshot_date AS last_seen, record_count
FROM last_records
JOIN (
    SELECT source, auction_id, min(snapshot_date) AS first_seen, count(*) AS record_count
    FROM listing_records GROUP BY source, auction_id
) USING (source, auction_id)
