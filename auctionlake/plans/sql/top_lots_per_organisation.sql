SELECT folded_organisation AS organisation,
       row_number() OVER (PARTITION BY folded_organisation ORDER BY reserve_amount DESC, auction_id)::INT AS place,
       auction_id, reserve_amount,
       reserve_amount::DOUBLE / sum(reserve_amount) OVER (PARTITION BY folded_organisation)::DOUBLE AS value_share
FROM last_records WHERE feed = 'bank_e' AND folded_organisation IS NOT NULL AND reserve_amount > 0
QUALIFY place <= 3
