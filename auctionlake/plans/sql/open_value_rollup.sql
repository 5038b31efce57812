WITH notices AS (
    SELECT DISTINCT auction_id, organisation, location, deadline, reserve_price, emd, category, source,
                    folded_category, folded_location, reserve_amount
    FROM combined WHERE days_until_submission >= 0
)
SELECT (3 - grouping(source) - grouping(folded_category) - grouping(folded_location))::INT AS level,
       source, folded_category AS category, folded_location AS location,
       count(*) AS notice_count, count(reserve_amount) AS priced_count,
       sum(reserve_amount)::DECIMAL(28, 2) AS total_reserve
FROM notices GROUP BY ROLLUP (source, folded_category, folded_location)
