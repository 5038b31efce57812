WITH chains AS (
    SELECT reserve_amount, [name FOR name IN [
        regexp_replace(piece, '^{space}+|{space}+$', '', 'g') FOR piece IN string_split(chain, '||')
    ] IF name <> ''] AS levels
    FROM last_records WHERE chain IS NOT NULL
)
SELECT array_to_string(levels[1:depth], '||') AS path, depth,
       CASE WHEN depth > 1 THEN array_to_string(levels[1:depth - 1], '||') END AS parent_path,
       count(*) AS listing_count, count(*) FILTER (depth = len(levels)) AS direct_count,
       sum(reserve_amount)::DECIMAL(28, 2) AS total_price
FROM (SELECT *, unnest(generate_series(1, len(levels)))::INT AS depth FROM chains)
GROUP BY path, depth, parent_path
