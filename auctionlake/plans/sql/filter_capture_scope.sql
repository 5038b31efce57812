SELECT zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source,
       (deadline::DATE - snapshot_date)::INT AS days_until_submission
FROM unified
WHERE (feed = 'albion' AND days_until_submission >= 0) OR (feed = 'web3' AND days_until_submission BETWEEN 0 AND 6)
