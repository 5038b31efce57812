WITH RECURSIVE links AS (
    SELECT ['link_of_e_auction', bank_e_id] AS one, ['Albion', albion_id] AS other FROM lot_card_pairs
    UNION
    SELECT ['link_of_e_auction', auction_id], ['link_of_e_auction', parent_id]
    FROM citing_lots WHERE parent_id IS NOT NULL
),
reached AS (
    SELECT source, auction_id, [source, auction_id] AS fellow FROM first_records WHERE feed IN ('bank_e', 'albion')
    UNION
    SELECT source, auction_id, other FROM reached JOIN (FROM links UNION SELECT other, one FROM links) ON one = fellow
)
SELECT source, auction_id, min(fellow)[1] AS group_source, min(fellow)[2] AS group_auction_id, count(*) AS group_size
FROM reached GROUP BY source, auction_id
