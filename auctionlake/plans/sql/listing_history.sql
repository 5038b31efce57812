SELECT zone_id, snapshot_date, row_no,
       auction_id, organisation, location, deadline, reserve_price, emd, category, source,
       (deadline::DATE - snapshot_date)::INT AS days_until_submission,
       row_number() OVER (PARTITION BY zone_id, snapshot_date ORDER BY feed_rank, row_no) AS position
FROM unified
