WITH daily AS (
    SELECT *, [organisation, location, deadline::VARCHAR, reserve_price, emd, category] AS content
    FROM listing_records
    QUALIFY row_number() OVER (PARTITION BY source, auction_id, snapshot_date ORDER BY zone_id DESC, row_no DESC) = 1
),
starts AS (
    FROM daily
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY source, auction_id ORDER BY snapshot_date)
)
SELECT source, auction_id, row_number() OVER by_date::INT AS version_no,
       organisation, location, deadline, reserve_price, emd, category,
       snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to
FROM starts WINDOW by_date AS (PARTITION BY source, auction_id ORDER BY snapshot_date)
