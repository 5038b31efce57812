-- The rows of alert_attachments, without the position, whose order within a day is free.
SELECT subscription_id, row_no, auction_id, organisation, location,
       strftime(deadline, '%d-%m-%Y') AS last_date_of_submission,
       reserve_price, emd, category, source, days_until_submission
FROM checked_subscriptions JOIN combined USING (zone_id)
WHERE reason IS NULL AND days_until_submission BETWEEN 0 AND days_threshold
