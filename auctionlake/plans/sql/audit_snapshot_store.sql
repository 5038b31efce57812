-- For a store whose list of snapshots has no digests.
WITH hashed AS (
    SELECT zone_id, feed, snapshot_date,
           sha256(row_no || ',' || array_to_string([coalesce(strlen(f) || ':' || f, '-') FOR f IN fields], ',')) AS hash
    FROM raw_records
),
sums AS (
    SELECT zone_id, feed, snapshot_date, count(*) AS records,
           sum(('0x' || hash[1:15])::BIGINT) AS high, sum(('0x' || hash[16:30])::BIGINT) AS low
    FROM hashed GROUP BY ALL
)
SELECT zone_id, feed, snapshot_date, snapshot_id, coalesce(records, 0) AS record_count,
       sha256(concat_ws(':', record_count, high, low)) AS digest,
       CASE WHEN snapshot_id IS NULL THEN 'unlisted' ELSE 'unsealed' END AS status
FROM (SELECT zone_id, feed, snapshot_date, min(snapshot_id) AS snapshot_id FROM feed_snapshots GROUP BY ALL)
FULL JOIN sums USING (zone_id, feed, snapshot_date)
