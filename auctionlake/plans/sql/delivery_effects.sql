WITH {delivery_terms},
came AS (SELECT * EXCLUDE (sign, row_no) FROM logged_records WHERE sign = 1),
went AS (SELECT * EXCLUDE (sign, row_no) FROM logged_records WHERE sign = -1),
new_ids AS (SELECT file_id, feed, auction_id FROM (FROM came EXCEPT ALL FROM went)),
old_ids AS (SELECT file_id, feed, auction_id FROM (FROM went EXCEPT ALL FROM came)),
amended AS (FROM (FROM new_ids INTERSECT ALL FROM old_ids) WHERE feed <> 'ibbi' AND auction_id <> '-'),
effects AS (
    SELECT file_id, 'added' AS effect FROM (FROM new_ids EXCEPT ALL FROM amended)
    UNION ALL SELECT file_id, 'withdrawn' FROM (FROM old_ids EXCEPT ALL FROM amended)
    UNION ALL SELECT file_id, 'amended' FROM amended
    UNION ALL SELECT file_id, 'moved' FROM (FROM came INTERSECT ALL FROM went)
)
SELECT file_id, arrived_at, zone_id, feed, snapshot_date,
       count(*) FILTER (effect = 'added') AS added_count, count(*) FILTER (effect = 'withdrawn') AS withdrawn_count,
       count(*) FILTER (effect = 'amended') AS amended_count, count(*) FILTER (effect = 'moved') AS moved_count
FROM deliveries LEFT JOIN effects USING (file_id)
GROUP BY ALL
