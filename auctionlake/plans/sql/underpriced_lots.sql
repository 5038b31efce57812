SELECT auction_id, folded_location AS city, folded_category AS category, reserve_amount,
       count(*) OVER peers AS peer_count, median(reserve_amount::DOUBLE) OVER peers AS peer_median,
       reserve_amount::DOUBLE / peer_median AS price_ratio
FROM last_records
WHERE feed = 'bank_e' AND folded_location IS NOT NULL AND folded_category IS NOT NULL AND reserve_amount > 0
WINDOW peers AS (PARTITION BY folded_location, folded_category)
QUALIFY peer_count >= 5 AND reserve_amount::DOUBLE < peer_median / 2
