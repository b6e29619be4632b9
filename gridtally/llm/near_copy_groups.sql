WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT row_id, generate_subscripts(words, 1) AS position,
           unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, concat_ws(' ', first, second, third) AS shingle
    FROM runs
    WHERE third IS NOT NULL OR position = 1
),
sizes AS MATERIALIZED (SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.row_id AS one, b.row_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_id <> b.row_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.row_id = one
    JOIN sizes b ON b.row_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached(row_id, doc_id) AS (
    SELECT row_id, doc_id FROM split
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM split
JOIN (SELECT row_id, min(doc_id) AS component_id FROM reached GROUP BY row_id) USING (row_id)
LEFT JOIN sizes USING (row_id)
