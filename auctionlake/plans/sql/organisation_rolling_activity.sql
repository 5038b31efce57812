WITH sightings AS (
    SELECT DISTINCT folded_organisation AS organisation, auction_id, snapshot_date AS seen,
                    min(snapshot_date) OVER (PARTITION BY folded_organisation, auction_id) AS first_seen
    FROM listing_records WHERE feed = 'bank_e' AND folded_organisation IS NOT NULL
)
SELECT organisation, snapshot_date, count(*) FILTER (seen = snapshot_date) AS day_listings,
       count(DISTINCT auction_id) AS week_listings, count(*) FILTER (first_seen = snapshot_date) AS new_listings
FROM (SELECT DISTINCT organisation, seen AS snapshot_date FROM sightings) JOIN sightings USING (organisation)
WHERE seen BETWEEN snapshot_date - 6 AND snapshot_date
GROUP BY organisation, snapshot_date
