-- The rows of upcoming_auctions, without the position, whose order within a day is free.
SELECT zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source, days_until_submission
FROM combined WHERE days_until_submission BETWEEN 0 AND 7
