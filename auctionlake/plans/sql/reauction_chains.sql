WITH RECURSIVE traced AS (
    SELECT auction_id, auction_id AS root_id, 1 AS round_no, reserve_amount AS root_amount
    FROM citing_lots WHERE parent_id IS NULL
    UNION ALL
    SELECT lot.auction_id, root_id, round_no + 1, root_amount
    FROM traced JOIN citing_lots lot ON lot.parent_id = traced.auction_id
)
SELECT auction_id, parent_id, root_id, round_no, reserve_amount::DOUBLE / nullif(root_amount, 0)::DOUBLE AS price_ratio
FROM citing_lots LEFT JOIN traced USING (auction_id)
