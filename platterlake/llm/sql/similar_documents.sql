WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_id,
           string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 5, 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row_id, b.row_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_id <> b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached (row_id, doc_id) AS (
    SELECT row_id, doc_id FROM texts
    UNION SELECT other, doc_id FROM reached JOIN links USING (row_id))
SELECT doc_id,
       (SELECT min(doc_id) FROM reached WHERE reached.row_id = texts.row_id) AS class_id,
       (SELECT count(*) FROM links WHERE links.row_id = texts.row_id) AS n_links
FROM texts
