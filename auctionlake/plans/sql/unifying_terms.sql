-- The steps from `raw_records`, stored or delivered, to `unified`.
present_records AS (
    SELECT * REPLACE (
        CASE WHEN auction_id NOT IN (FROM missing_tokens) THEN auction_id END AS auction_id,
        CASE WHEN organisation NOT IN (FROM missing_tokens) THEN organisation END AS organisation,
        CASE WHEN location NOT IN (FROM missing_tokens) THEN location END AS location,
        CASE WHEN deadline_text NOT IN (FROM missing_tokens) THEN deadline_text END AS deadline_text,
        CASE WHEN reserve_price NOT IN (FROM missing_tokens) THEN reserve_price END AS reserve_price,
        CASE WHEN emd NOT IN (FROM missing_tokens) THEN emd END AS emd,
        CASE WHEN category NOT IN (FROM missing_tokens) THEN category END AS category
    )
    FROM raw_records
),
-- Every text in a date field that is a real date in its feed's shape, with the moment that it states.
readable_dates AS (
    SELECT feed, stated, try_strptime(spaced, ['%d-%m-%Y', '%d/%m/%Y', '%d %b %Y', '%d-%b-%Y %I:%M %p']) AS moment
    FROM (
        SELECT *, regexp_replace(stated, '{space}+', ' ', 'g') AS spaced
        FROM (
            SELECT feed, deadline_text AS stated FROM raw_records
            UNION SELECT 'web3', unnest([submission_start_date, auction_start_date]) FROM web3_records
        )
    )
    WHERE NOT contains(spaced, '0000') AND CASE feed
        WHEN 'ibbi' THEN regexp_full_match(spaced, '\d\d?-\d\d?-\d{4}')
        WHEN 'albion' THEN regexp_full_match(spaced, '\d\d?/\d\d?/\d{4}')
        WHEN 'bank_e' THEN regexp_full_match(spaced, '\d\d? [A-Za-z]{3} \d{4}')
        ELSE regexp_full_match(spaced, '\d\d?-[A-Za-z]{3}-\d{4} \d\d?:\d\d? [AaPp][Mm]')
    END
),
mapped_records AS (
    SELECT * REPLACE (
        CASE WHEN feed = 'albion' THEN nullif(regexp_extract(category, '{not_space}+'), '') ELSE category END AS category
    ), NULL::VARCHAR AS chain
    FROM present_records WHERE feed <> 'web3'
    UNION ALL BY NAME
    SELECT * EXCLUDE (levels) REPLACE (
        coalesce(auction_id, '-') AS auction_id,
        coalesce(levels, '-') AS organisation,
        CASE WHEN contains(levels, 'Govt of ')
             THEN regexp_replace(regexp_extract(levels, 'Govt of ([^|]*)', 1), '^{space}+|{space}+$', '', 'g')
             ELSE '-' END AS location,
        coalesce(reserve_price, '-') AS reserve_price,
        coalesce(emd, '-') AS emd,
        coalesce(category, '-') AS category
    )
    FROM (
        SELECT *, organisation AS chain, array_to_string(string_split(organisation, '|')[1:3], '|') AS levels
        FROM present_records WHERE feed = 'web3'
    )
),
-- Unified records, with their amounts and their folded texts.
unified AS (
    SELECT m.*, d.moment AS deadline,
           nullif(replace(regexp_extract(reserve_price, '{amount}', 1), ',', ''), '')::DECIMAL(18, 2) AS reserve_amount,
           nullif(replace(regexp_extract(emd, '{amount}', 1), ',', ''), '')::DECIMAL(18, 2) AS emd_amount,
           lower(trim(regexp_replace(organisation, '{space}+', ' ', 'g'), ' ')) AS folded_organisation,
           lower(trim(regexp_replace(location, '{space}+', ' ', 'g'), ' ')) AS folded_location,
           lower(trim(regexp_replace(category, '{space}+', ' ', 'g'), ' ')) AS folded_category
    FROM mapped_records m
    LEFT JOIN readable_dates d ON d.feed = m.feed AND d.stated = m.deadline_text
)
