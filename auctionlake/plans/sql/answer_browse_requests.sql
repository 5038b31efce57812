WITH requests AS (SELECT DISTINCT *, requested_at::DATE AS as_of FROM browse_requests),
seen AS (
    SELECT request_id, feed, max(snapshot_date) AS snapshot_date
    FROM requests JOIN feed_snapshots USING (zone_id) WHERE snapshot_date <= as_of GROUP BY request_id, feed
),
kept AS (
    SELECT request_id, row_no, deadline
    FROM requests JOIN seen USING (request_id) JOIN unified USING (zone_id, feed, snapshot_date)
    WHERE coalesce(source_choice, 'All') IN ('All', source)
      AND (min_days IS NULL OR max_days IS NULL OR deadline::DATE - as_of BETWEEN min_days AND max_days)
)
SELECT request_id, zone_id, as_of, count(row_no) AS match_count, min(deadline) AS earliest_deadline
FROM requests LEFT JOIN kept USING (request_id) GROUP BY request_id, zone_id, as_of
