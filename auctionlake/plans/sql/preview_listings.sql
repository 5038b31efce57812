SELECT row_number() OVER (PARTITION BY zone_id ORDER BY feed_rank, row_no)::INT AS position,
       zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source, days_until_submission
FROM combined QUALIFY position <= 5
