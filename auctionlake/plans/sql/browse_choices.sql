WITH choices AS (
    SELECT zone_id, 'All' AS source_choice, count(source) AS row_count,
           min(days_until_submission) AS low, max(days_until_submission) AS high
    FROM zones LEFT JOIN combined USING (zone_id) GROUP BY zone_id
    UNION ALL
    SELECT zone_id, source, count(*), min(days_until_submission), max(days_until_submission)
    FROM combined GROUP BY zone_id, source
)
SELECT zone_id, source_choice,
       row_number() OVER (PARTITION BY zone_id ORDER BY source_choice <> 'All', source_choice)::INT AS position,
       row_count,
       CASE WHEN low IS NOT NULL THEN greatest(low, 0) END AS min_days,
       CASE WHEN low IS NOT NULL THEN greatest(high, greatest(low, 0) + 1) END AS max_days
FROM choices
