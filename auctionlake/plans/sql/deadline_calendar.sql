SELECT z.zone_id, closing_date,
       count(*) FILTER (feed = 'ibbi') AS ibbi_count, count(*) FILTER (feed = 'albion') AS albion_count,
       count(*) FILTER (feed = 'bank_e') AS bank_e_count, count(*) FILTER (feed = 'web3') AS web3_count,
       sum(count(feed)) OVER (PARTITION BY z.zone_id ORDER BY closing_date)::BIGINT AS running_total
FROM (SELECT zone_id, DATE '2025-06-17' + unnest(range(8))::INT AS closing_date FROM zones) z
LEFT JOIN combined c ON c.zone_id = z.zone_id AND deadline::DATE = closing_date
GROUP BY z.zone_id, closing_date
