WITH daily AS (
    SELECT source, auction_id, snapshot_date,
           lag(min(reserve_amount)) OVER (PARTITION BY source, auction_id ORDER BY snapshot_date) AS old_amount,
           min(reserve_amount) AS new_amount
    FROM listing_records WHERE reserve_amount > 0 GROUP BY source, auction_id, snapshot_date
)
SELECT *, new_amount::DOUBLE / old_amount::DOUBLE AS price_ratio FROM daily WHERE old_amount <> new_amount
