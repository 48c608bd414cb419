WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
passages AS (
    SELECT row_id, place, word,
           CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
           ) END AS passage
    FROM places
),
counted AS (
    SELECT row_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats
    FROM passages
),
judged AS (
    SELECT row_id, place, word,
           bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_id)
GROUP BY row_id, doc_id
