SELECT auction_id, arrived_at AS first_arrived_at, zone_id, snapshot_date,
       organisation, location, deadline, reserve_price, emd, category
FROM listing_records WHERE feed = 'bank_e'
QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY arrived_at, snapshot_date, zone_id, row_no) = 1
