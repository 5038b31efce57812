WITH {delivery_terms}
SELECT * EXCLUDE (feed) FROM earlier_records
