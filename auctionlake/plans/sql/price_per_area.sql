WITH described AS (
    SELECT *, regexp_extract(
        lower(regexp_replace(asset, '{space}+', ' ', 'g')),
        '(?:^|[^\d,.])(\d{1,9}(?:\.\d+)?) sq (ft|m)', ['number', 'unit']
    ) AS area
    FROM last_records WHERE feed = 'bank_e'
)
SELECT auction_id, category,
       nullif(area.number, '')::DOUBLE * CASE area.unit WHEN 'ft' THEN 0.09290304::DOUBLE ELSE 1 END AS area_sq_m,
       reserve_amount, reserve_amount::DOUBLE / area_sq_m AS price_per_sq_m
FROM described WHERE area_sq_m > 0
