-- Texts are written in hexadecimal, two digits to a byte, so that a string may start inside a character.
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(length(digits) // 2)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM texts
),
strings AS (
    SELECT doc_id, place, byte, substr(digits, 2 * place + 1, 200) AS string FROM bytes JOIN texts USING (doc_id)
),
repeats AS (
    SELECT doc_id, place, byte,
           length(string) = 200 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS is_repeat
    FROM strings
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM repeats
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
