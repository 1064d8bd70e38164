WITH tokenized AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS size, array_to_string(words[first:first + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS first
          FROM tokenized WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT id, size, unnest(generate_series(1, len(words) - size + 1)) AS first,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM tokenized, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS word FROM runs JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM tokenized LEFT JOIN hits USING (id)
WHERE NOT is_item
