-- Definitions that all statements share.
WITH RECURSIVE
missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
-- The four record tables under common names, with all published fields as a list.
raw_records AS (
    SELECT 'ibbi' AS feed, 'IBBI' AS source, 1 AS feed_rank, zone_id, snapshot_date, row_no, arrived_at,
           cin_no AS auction_id, corporate_debtor AS organisation, '-' AS location, last_date AS deadline_text,
           reserve_price, '-' AS emd, '-' AS category, NULL::VARCHAR AS asset,
           [cin_no, corporate_debtor, last_date, reserve_price] AS fields
    FROM ibbi_records
    UNION ALL
    SELECT 'albion', 'Albion', 2, zone_id, snapshot_date, row_no, arrived_at,
           auction_id, bank_name, property_location, auction_date, reserve_price, '-', heading, NULL,
           [auction_id, heading, property_location, bank_name, reserve_price, auction_date]
    FROM albion_records
    UNION ALL
    SELECT 'bank_e', 'link_of_e_auction', 3, zone_id, snapshot_date, row_no, arrived_at,
           auction_id, organisation, city, last_date, reserve_price, emd, unnamed_13, asset,
           [unnamed_0, auction_id, organisation, asset, city, last_date, reserve_price, emd, event_type, drt_name,
            unnamed_10, unnamed_11, unnamed_12, unnamed_13, unnamed_14]
    FROM bank_e_records
    UNION ALL
    SELECT 'web3', 'link_of_website_web3', 4, zone_id, snapshot_date, row_no, arrived_at,
           auction_id, organisation_chain, NULL, submission_end_date, starting_price, emd_amount, product_category, NULL,
           [organisation_chain, auction_id, emd_amount, starting_price, submission_start_date, submission_end_date,
            auction_start_date, product_category]
    FROM web3_records
),
{unifying_terms},
listing_records AS (
    FROM unified WHERE feed <> 'ibbi' AND auction_id <> '-'
),
first_records AS (
    FROM listing_records
    QUALIFY row_number() OVER (PARTITION BY feed, auction_id ORDER BY snapshot_date, zone_id, row_no) = 1
),
last_records AS (
    FROM listing_records
    QUALIFY row_number() OVER (PARTITION BY feed, auction_id ORDER BY snapshot_date DESC, zone_id DESC, row_no DESC) = 1
),
snapshots AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY zone_id, feed ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT zone_id, feed, snapshot_date FROM feed_snapshots)
),
-- The run date is 2025-06-17.
latest_snapshots AS (
    SELECT zone_id, feed, max(snapshot_date) AS snapshot_date
    FROM feed_snapshots WHERE snapshot_date <= DATE '2025-06-17' GROUP BY zone_id, feed
),
zones AS (
    SELECT DISTINCT zone_id FROM latest_snapshots
),
combined AS (
    SELECT *, (deadline::DATE - DATE '2025-06-17')::INT AS days_until_submission
    FROM unified JOIN latest_snapshots USING (zone_id, feed, snapshot_date)
),
checked_subscriptions AS (
    SELECT *, CASE WHEN coalesce(sender, '') = '' THEN 'no_sender'
                   WHEN len(addresses) = 0 THEN 'no_recipients'
                   WHEN len([a FOR a IN addresses IF NOT contains(a, '@')]) > 0 THEN 'bad_address' END AS reason
    FROM (
        SELECT subscription_id, zone_id, sender, coalesce(days_threshold, 7) AS days_threshold,
               [a FOR a IN [
                   regexp_replace(piece, '^{space}+|{space}+$', '', 'g')
                   FOR piece IN string_split(coalesce(recipients, ''), ',')
               ] IF a <> ''] AS addresses
        FROM subscriptions
    )
),
lot_card_pairs AS (
    WITH keyed AS (SELECT *, trim(split_part(folded_location, ',', 1), ' ') AS city FROM first_records)
    SELECT lot.auction_id AS bank_e_id, card.auction_id AS albion_id, folded_organisation AS organisation, city,
           reserve_amount, (card.deadline::DATE - lot.deadline::DATE)::INT AS days_apart
    FROM keyed lot JOIN keyed card USING (folded_organisation, city, reserve_amount)
    WHERE lot.feed = 'bank_e' AND card.feed = 'albion' AND folded_organisation <> '' AND city <> ''
      AND card.deadline::DATE - lot.deadline::DATE BETWEEN 0 AND 3
),
citing_lots AS (
    SELECT lot.auction_id, parent.auction_id AS parent_id, lot.reserve_amount
    FROM first_records lot
    LEFT JOIN (FROM first_records WHERE feed = 'bank_e') parent
        ON parent.auction_id = regexp_extract(lot.asset, 'Re-auction of lot (\d*)', 1)
    WHERE lot.feed = 'bank_e'
)
