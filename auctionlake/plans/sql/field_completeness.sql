WITH cells AS (
    SELECT feed, snapshot_date, unnest(fields) AS stated, unnest(CASE feed
        WHEN 'ibbi' THEN ['cin_no', 'corporate_debtor', 'last_date', 'reserve_price']
        WHEN 'albion' THEN ['auction_id', 'heading', 'property_location', 'bank_name', 'reserve_price', 'auction_date']
        WHEN 'bank_e' THEN [
            'unnamed_0', 'auction_id', 'organisation', 'asset', 'city', 'last_date', 'reserve_price', 'emd',
            'event_type', 'drt_name', 'unnamed_10', 'unnamed_11', 'unnamed_12', 'unnamed_13', 'unnamed_14']
        ELSE ['organisation_chain', 'auction_id', 'emd_amount', 'starting_price', 'submission_start_date',
              'submission_end_date', 'auction_start_date', 'product_category']
    END) AS field_name
    FROM raw_records
)
SELECT feed, snapshot_date, field_name, count(*) AS record_count, count(*) - count(value) AS missing_count,
       count(*) FILTER (regexp_full_match(value, '{space}*-?-?{space}*')) AS placeholder_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (SELECT *, CASE WHEN stated NOT IN (FROM missing_tokens) THEN stated END AS value FROM cells)
GROUP BY feed, snapshot_date, field_name
