WITH RECURSIVE runs AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents),
words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs WHERE length(run) >= 7 GROUP BY word HAVING n >= 2
),
-- Near words are equal once a letter or a gap in each is blanked.
blanked AS (
    SELECT word, n, left(word, place) || '?' || substr(word, place + 1 + skipped) AS pattern
    FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words), unnest([0, 1]) AS skips(skipped)
),
near AS (
    SELECT DISTINCT one.word, other.word AS other, other.n AS other_n
    FROM blanked AS one JOIN blanked AS other ON one.pattern = other.pattern AND one.word <> other.word
),
formed AS (
    SELECT word, n, count(other) AS n_near,
           first(other ORDER BY other_n DESC, other) FILTER (other_n >= 10 * n) AS form,
           max(other_n) FILTER (other_n >= 10 * n) AS form_n
    FROM words LEFT JOIN near USING (word)
    GROUP BY word, n
),
rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON formed.form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
