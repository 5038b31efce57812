SELECT zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source, days_until_submission
FROM combined WHERE source = 'link_of_e_auction' AND days_until_submission BETWEEN 1 AND 10
