SELECT auction_id, opens.moment AS opens_at, deadline AS closes_at, auction.moment AS auction_at,
       date_diff('minute', opens_at, closes_at) AS window_minutes,
       date_diff('minute', closes_at, auction_at) AS wait_minutes,
       CASE WHEN opens_at IS NULL OR closes_at IS NULL OR auction_at IS NULL THEN 'unreadable'
            WHEN closes_at < opens_at THEN 'closes_before_opening'
            WHEN auction_at < closes_at THEN 'auction_before_closing'
            ELSE 'ok' END AS status
FROM last_records listing
LEFT JOIN readable_dates opens ON opens.feed = listing.feed AND opens.stated = fields[5]
LEFT JOIN readable_dates auction ON auction.feed = listing.feed AND auction.stated = fields[7]
WHERE listing.feed = 'web3'
