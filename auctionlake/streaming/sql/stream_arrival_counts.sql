SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, folded_organisation AS organisation,
       count(*) AS record_count, count(*) FILTER (arrived_at::DATE > snapshot_date) AS late_count,
       count(*) - count(deadline) AS undated_count
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM unified WHERE feed = 'bank_e'
)
GROUP BY window_start, folded_organisation
