SELECT file_id, zone_id, file_name, arrived_at, row_number() OVER takes AS take_no,
       strlen(file_text) AS length_bytes, sha256(file_text) AS digest,
       CASE WHEN take_no = 1 THEN 'first' WHEN file_text = lag(file_text) OVER takes THEN 'repeat'
            ELSE 'correction' END AS kind
FROM landed_files
WINDOW takes AS (PARTITION BY zone_id, file_name ORDER BY arrived_at, file_id)
