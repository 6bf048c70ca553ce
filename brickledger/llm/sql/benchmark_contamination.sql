WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), postings AS (
    SELECT doc_id, item_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (SELECT *, list_distinct([array_to_string(words[i:i + 4], ' ')
                                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
          FROM words WHERE len(words) > 0)
), hits AS (
    SELECT document.doc_id, item.item_id, count(*) / item.size AS containment
    FROM postings AS document JOIN postings AS item USING (shingle)
    WHERE document.doc_id IS NOT NULL AND item.item_id IS NOT NULL
    GROUP BY document.doc_id, item.item_id, item.size
    HAVING 100 * count(*) >= 75 * item.size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
