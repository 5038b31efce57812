-- The landed feed files, their unified records, and what each one changes in the snapshot store.
feed_files AS (
    SELECT file_id, zone_id, arrived_at, regexp_extract(file_name, '(.*)_auctions_', 1) AS feed,
           try_strptime(regexp_extract(file_name, '\d{8}'), '%Y%m%d')::DATE AS snapshot_date,
           regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10) AS text,
           -- A token is a field with the separator or line feed that ends it.
           if(feed = 'ibbi',
              regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^"\t\n][^\t\n]*)?[\t\n]'),
              regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]')) AS tokens
    FROM landed_files
    WHERE regexp_full_match(file_name, 'ibbi_auctions_\d{8}\.xls|(albion|bank_e|web3)_auctions_\d{8}\.csv')
      AND year(snapshot_date) > 0
),
-- The tokens of a file with an unclosed quote do not add up to its text.
file_fields AS (
    SELECT file_id, place, token,
           count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY file_id ORDER BY place DESC) AS lines_left,
           regexp_extract(token, '(?s)^(?:"((?:[^"]|"")*)")?(.*?)(?:\r\n|.)$', ['quoted', 'rest']) AS parts
    FROM (
        SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM feed_files WHERE array_to_string(tokens, '') = text
    )
),
file_lines AS (
    SELECT file_id, list(replace(parts.quoted, '""', '"') || parts.rest ORDER BY place) AS cells,
           (row_number() OVER (PARTITION BY file_id ORDER BY lines_left DESC) - 1)::INT AS row_no
    FROM file_fields GROUP BY file_id, lines_left
    HAVING bool_or(token NOT IN (chr(10), chr(13) || chr(10)))
),
-- The headers behind the id, organisation, location, deadline, reserve price, deposit and category.
required_headers (feed, names) AS (VALUES
    ('ibbi', ['CIN No.', 'Name of Corporate Debtor', NULL, 'Last date of Submission', 'Reserve Price', NULL, NULL]),
    ('albion', ['Auction ID', 'Bank Name', 'Location', 'Auction Date', 'Reserve Price', NULL, 'Heading']),
    ('bank_e', ['Auction ID', 'Bank/Organisation Name', 'City/District', 'Sealed Bid Submission last date',
                'Reserve Price', 'EMD', '']),
    ('web3', ['Auction ID', 'Organisation Chain', NULL, 'Submission End Date', 'Starting Price', 'EMD Amount',
              'Product Category'])
),
headed_files AS (
    SELECT file_id, zone_id, feed, snapshot_date, arrived_at, len(cells) AS width,
           [CASE WHEN name = '' THEN if(cells[14] = '', 14, 0)
                 WHEN name <> '' THEN coalesce(list_position(cells, name), 0) END FOR name IN names] AS places
    FROM feed_files JOIN file_lines USING (file_id) JOIN required_headers USING (feed) WHERE row_no = 0
),
deliveries AS (
    SELECT *, lag(file_id) OVER takes AS previous_id, lead(arrived_at) OVER takes AS replaced_at
    FROM headed_files JOIN (SELECT file_id, max(len(cells)) AS width FROM file_lines GROUP BY file_id) USING (file_id, width)
    WHERE NOT list_contains(places, 0)
    WINDOW takes AS (PARTITION BY zone_id, feed, snapshot_date ORDER BY arrived_at, file_id)
),
stored_records AS (
    SELECT zone_id, feed, snapshot_date, row_no,
           auction_id, organisation, location, deadline, reserve_price, emd, category, source
    FROM unified
),
delivered_records AS (
    WITH raw_records AS (
        SELECT file_id, zone_id, feed, snapshot_date, row_no,
               [if(place IS NULL, '-', cells[place]) FOR place IN places] AS picked,
               picked[1] AS auction_id, picked[2] AS organisation, picked[3] AS location, picked[4] AS deadline_text,
               picked[5] AS reserve_price, picked[6] AS emd, picked[7] AS category,
               CASE feed WHEN 'ibbi' THEN 'IBBI' WHEN 'albion' THEN 'Albion' WHEN 'bank_e' THEN 'link_of_e_auction'
                         ELSE 'link_of_website_web3' END AS source
        FROM deliveries JOIN file_lines USING (file_id) WHERE row_no > 0
    ),
    {unifying_terms}
    SELECT file_id, zone_id, feed, snapshot_date, row_no,
           auction_id, organisation, location, deadline, reserve_price, emd, category, source
    FROM unified
),
displaced_records AS (
    SELECT d.file_id, held.* FROM stored_records held JOIN deliveries d USING (zone_id, feed, snapshot_date)
    WHERE previous_id IS NULL
    UNION ALL
    SELECT d.file_id, held.* EXCLUDE (file_id) FROM delivered_records held JOIN deliveries d ON held.file_id = previous_id
),
logged_records AS (
    SELECT 1 AS sign, * FROM (FROM delivered_records EXCEPT ALL FROM displaced_records)
    UNION ALL
    SELECT -1, * FROM (FROM displaced_records EXCEPT ALL FROM delivered_records)
),
-- The store after all deliveries, and when the run date 2025-06-22 began.
final_records AS (
    SELECT * FROM stored_records ANTI JOIN deliveries USING (zone_id, feed, snapshot_date)
    UNION ALL
    SELECT * EXCLUDE (file_id) FROM delivered_records
    WHERE file_id IN (SELECT file_id FROM deliveries WHERE replaced_at IS NULL)
),
earlier_deliveries AS (
    FROM deliveries WHERE arrived_at < DATE '2025-06-22'
),
earlier_records AS (
    SELECT * FROM stored_records ANTI JOIN earlier_deliveries USING (zone_id, feed, snapshot_date)
    UNION ALL
    SELECT * EXCLUDE (file_id) FROM delivered_records
    WHERE file_id IN (SELECT file_id FROM earlier_deliveries WHERE coalesce(replaced_at >= DATE '2025-06-22', true))
)
