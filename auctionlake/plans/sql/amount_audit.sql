SELECT zone_id, snapshot_date, row_no, source, auction_id, reserve_amount, emd_amount,
       emd_amount::DOUBLE / nullif(reserve_amount, 0)::DOUBLE AS emd_share,
       CASE WHEN coalesce(reserve_price, '-') = '-' THEN 'no_price'
            WHEN reserve_amount IS NULL THEN 'unreadable_price'
            WHEN reserve_amount = 0 THEN 'zero_price'
            WHEN emd_amount >= reserve_amount THEN 'deposit_not_below_price'
            ELSE 'ok' END AS status
FROM unified
