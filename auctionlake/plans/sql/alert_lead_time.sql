WITH arrivals AS (
    SELECT source, auction_id, arrived_at::DATE AS arrived, (deadline::DATE - arrived)::INT AS days_left,
           CASE WHEN days_left BETWEEN 0 AND 7 THEN arrived END AS alert_date,
           min(alert_date) OVER (PARTITION BY source, auction_id) AS first_alert_date
    FROM listing_records
)
SELECT source, auction_id, first_alert_date, min(days_left) FILTER (alert_date = first_alert_date) AS lead_days,
       count(DISTINCT alert_date) AS alert_days,
       CASE WHEN first_alert_date IS NOT NULL THEN 'alerted' WHEN count(days_left) = 0 THEN 'undated'
            WHEN bool_and(days_left < 0) THEN 'too_late' ELSE 'too_early' END AS outcome
FROM arrivals GROUP BY source, auction_id, first_alert_date
