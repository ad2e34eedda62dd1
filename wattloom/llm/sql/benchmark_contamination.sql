WITH texts AS MATERIALIZED (
         SELECT is_item, id, regexp_extract_all(
                    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
         FROM (SELECT false, doc_id, text FROM documents
               UNION ALL SELECT true, item_id, text FROM benchmark) given(is_item, id, text)),
     placed AS MATERIALIZED (SELECT is_item, id, words, unnest(range(1, len(words) + 1)) AS first FROM texts),
     windows AS MATERIALIZED (
         SELECT id AS item_id, least(len(words), 13) AS size, array_to_string(words[first:first + size - 1], ' ') AS phrase
         FROM placed WHERE is_item AND first + size - 1 <= len(words)),
     passages AS (
         SELECT id, first, size, array_to_string(words[first:first + size - 1], ' ') AS phrase
         FROM placed, (SELECT DISTINCT size FROM windows) WHERE NOT is_item),
     hits AS (SELECT id, item_id, unnest(range(first, first + size)) AS word FROM passages JOIN windows USING (size, phrase)),
     totals AS (
         SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
         FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, ifnull(n_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
       sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
       (20 * totals.n_hit >= n_words) IS TRUE AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
