WITH absent AS (
    SELECT zone_id, feed, unnest(generate_series(min(snapshot_date), DATE '2025-06-17', INTERVAL 1 DAY))::DATE AS due
    FROM feed_snapshots GROUP BY zone_id, feed
    EXCEPT SELECT zone_id, feed, snapshot_date FROM feed_snapshots
)
SELECT zone_id, feed, min(due) AS gap_start, max(due) AS gap_end, count(*)::INT AS gap_days,
       max(due) = DATE '2025-06-17' AS ongoing
FROM (SELECT *, due - row_number() OVER (PARTITION BY zone_id, feed ORDER BY due)::INT AS run FROM absent)
GROUP BY zone_id, feed, run
