WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
),
words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
),
buckets AS (SELECT word, crc32(word) % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)),
features AS (FROM words JOIN buckets USING (word)),
counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS ours, count(*) FILTER (is_target) AS wanted
    FROM features GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (wanted + 1)::DOUBLE * (sum(ours) OVER () + 10000) / ((ours + 1)::DOUBLE * (sum(wanted) OVER () + 10000))
    )) AS gain
    FROM counts
),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
scored AS (SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM weighed),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
FROM scored LEFT JOIN drawn USING (doc_id)
