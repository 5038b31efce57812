SELECT bank_e_id, albion_id, organisation, city, reserve_amount, days_apart FROM lot_card_pairs
