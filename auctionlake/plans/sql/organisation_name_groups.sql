WITH RECURSIVE spellings AS (
    SELECT folded_organisation AS name, count(*) AS record_count
    FROM unified WHERE feed IN ('bank_e', 'albion') AND folded_organisation <> '' GROUP BY name
),
-- DuckDB's levenshtein counts bytes, so edits of one code point are spelled out.
shortened AS (
    SELECT name, place, name[1:place - 1] || name[place + 1:] AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM spellings WHERE length(name) >= 8)
),
links AS (
    SELECT a.name AS one, b.name AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION
    SELECT a.name, b.name FROM shortened a JOIN spellings b ON b.name = a.rest WHERE length(b.name) >= 8
),
reached AS (
    SELECT name, record_count, name AS fellow FROM spellings
    UNION
    SELECT name, record_count, other FROM reached JOIN (FROM links UNION SELECT other, one FROM links) ON one = fellow
)
SELECT r.name, r.record_count, first(s.name ORDER BY s.record_count DESC, s.name) AS standard_name,
       count(*) AS group_size
FROM reached r JOIN spellings s ON s.name = r.fellow GROUP BY r.name, r.record_count
