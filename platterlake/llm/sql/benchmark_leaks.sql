WITH
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)),
placed AS (
    SELECT row_id, item_id, is_item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed),
windows AS (SELECT DISTINCT item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)),
tried AS (
    SELECT row_id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size
    FROM runs WHERE NOT is_item),
hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(windows.run))) AS hit
    FROM tried JOIN windows ON tried.run[1:size] = windows.run),
found AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_id)
WHERE NOT is_item
