SELECT input, day, count(*) AS row_count, 'new' AS state
FROM (
    SELECT 'crawls' AS input, snapshot_date AS day FROM list_pages
    UNION ALL SELECT 'crawls', snapshot_date FROM detail_pages
    UNION ALL SELECT 'deliveries', arrived_at::DATE FROM landed_files
)
GROUP BY input, day
