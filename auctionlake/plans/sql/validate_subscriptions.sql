SELECT subscription_id, addresses, days_threshold, reason IS NULL AS valid, reason FROM checked_subscriptions
