SELECT zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source,
       days_until_submission, DATE '2025-06-17' AS as_of
FROM combined
