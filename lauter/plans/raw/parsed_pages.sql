-- Landed and recorded pages with their elements, which are null for an unreadable body.
-- uses: page_answers
WITH decoded AS (
    SELECT *, try(decode(body)) AS content
    FROM (
        SELECT 'landed' AS origin, ingestion_date, run_id, page, true AS answered, body
        FROM raw_pages
        UNION ALL
        SELECT 'recorded', * FROM page_answers
    )
), checked AS (
    SELECT
        * EXCLUDE (content),
        -- DuckDB itself lets trailing commas, NaN and Infinity pass.
        CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\[') AND NOT regexp_matches(
            regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN content END AS content
    FROM decoded
)
SELECT * EXCLUDE (content), json_extract(content, '$[*]') AS elements, len(elements) AS n_records
FROM checked
