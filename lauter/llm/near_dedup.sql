-- The result of queries.near_dedup in plain DuckDB SQL, as a second opinion for the tests.
WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id,
        list_distinct(list_transform(
            range(greatest(len(words) - 2, least(len(words), 1))),
            lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3])
        )) AS shingles
    FROM split
),
shingles AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS neighbour
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT links.doc_id, other FROM links JOIN reachable ON neighbour = reachable.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY 1) USING (doc_id)
