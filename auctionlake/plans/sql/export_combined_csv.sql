SELECT zone_id, auction_id, nullif(organisation, '') AS organisation, nullif(location, '') AS location,
       coalesce(strftime(deadline, '%d-%m-%Y'), '-') AS last_date_of_submission, reserve_price, emd, category, source,
       coalesce(days_until_submission::VARCHAR, '-') AS days_until_submission
FROM combined
