WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
places AS (
  SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
  SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
  FROM places),
windows AS (SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)),
hits AS (
  SELECT id, item_id, unnest(range(place, place + size)) AS hit
  FROM (SELECT id, place, size, run[:size] AS run
        FROM runs, (SELECT DISTINCT len(run) AS size FROM windows) WHERE NOT is_item AND len(run) >= size)
  JOIN windows USING (run)),
found AS (
  SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
