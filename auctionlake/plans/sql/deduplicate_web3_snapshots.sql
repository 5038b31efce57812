SELECT zone_id, snapshot_date, min(row_no) AS row_no, organisation_chain, auction_id, emd_amount, starting_price,
       submission_start_date, submission_end_date, auction_start_date, product_category, count(*) AS copies
FROM web3_records
WHERE coalesce(organisation_chain, auction_id, emd_amount, starting_price,
               submission_start_date, submission_end_date, auction_start_date, product_category) IS NOT NULL
GROUP BY ALL
