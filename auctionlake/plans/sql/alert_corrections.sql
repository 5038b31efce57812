WITH {delivery_terms},
known_snapshots AS (
    SELECT zone_id, feed, snapshot_date, unnest([-1, 1]) AS sign FROM feed_snapshots
    UNION ALL SELECT zone_id, feed, snapshot_date, -1 FROM earlier_deliveries
    UNION ALL SELECT zone_id, feed, snapshot_date, 1 FROM deliveries
),
serving AS (
    SELECT zone_id, feed, sign, max(snapshot_date) AS snapshot_date
    FROM known_snapshots WHERE snapshot_date <= DATE '2025-06-22' GROUP BY ALL
)
SELECT zone_id, auction_id, organisation, location, deadline, reserve_price, emd, category, source,
       (deadline::DATE - DATE '2025-06-22')::INT AS days_until_submission,
       if(sum(sign) > 0, 'missed', 'retracted') AS correction, abs(sum(sign))::BIGINT AS copies
FROM (SELECT *, -1 AS sign FROM earlier_records UNION ALL SELECT *, 1 FROM final_records)
JOIN serving USING (zone_id, feed, snapshot_date, sign)
WHERE days_until_submission BETWEEN 0 AND 7
GROUP BY ALL HAVING sum(sign) <> 0
