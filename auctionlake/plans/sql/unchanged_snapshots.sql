WITH contents AS (
    SELECT zone_id, feed, snapshot_date, previous_date, count(row_no) AS record_count,
           list(fields ORDER BY row_no) AS content
    FROM snapshots LEFT JOIN raw_records USING (zone_id, feed, snapshot_date)
    GROUP BY zone_id, feed, snapshot_date, previous_date
),
compared AS (
    SELECT *, record_count > 0 AND content IS NOT DISTINCT FROM
              lag(content) OVER (PARTITION BY zone_id, feed ORDER BY snapshot_date) AS unchanged
    FROM contents
)
SELECT zone_id, feed, snapshot_date, previous_date,
       max(snapshot_date) FILTER (NOT unchanged) OVER (PARTITION BY zone_id, feed ORDER BY snapshot_date) AS same_since,
       record_count
FROM compared QUALIFY unchanged
