-- The result of queries.stupid_backoff in plain DuckDB SQL, as a second opinion for the tests.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS c FROM split),
trigrams AS (
    SELECT *, lag(c, 2) OVER reading AS a, lag(c) OVER reading AS b
    FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
counts_elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM trigrams
),
scored AS (
    SELECT doc_id, n1 = 0 AS unseen,
        least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs,
        CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER reading
            WHEN n2 > 0 THEN n2 / lag(n1) OVER reading
            ELSE greatest(n1, 1) / greatest(n0, 1)
        END AS ratio
    FROM counts_elsewhere
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(ratio) AS n_words,
    count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -avg(log10(ratio * pow(0.4, backoffs)))) AS perplexity
FROM (SELECT doc_id FROM documents) LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
