SELECT zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source
FROM unified WHERE feed = 'albion'
