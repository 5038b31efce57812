WITH sizes AS (
    SELECT zone_id, feed, snapshot_date, count(row_no) AS record_count
    FROM snapshots LEFT JOIN raw_records USING (zone_id, feed, snapshot_date) GROUP BY zone_id, feed, snapshot_date
)
SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(record_count::DOUBLE) OVER recent END AS usual_count,
       coalesce(record_count < usual_count / 2, false) AS suspect
FROM sizes
WINDOW recent AS (PARTITION BY zone_id, feed ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
