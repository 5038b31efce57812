WITH {delivery_terms}
SELECT * EXCLUDE (feed) FROM logged_records JOIN (SELECT file_id, arrived_at FROM deliveries) USING (file_id)
