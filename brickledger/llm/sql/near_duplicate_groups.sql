WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM words WHERE len(words) > 0
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings AS one JOIN postings AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles,
       (SELECT min(member) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents LEFT JOIN sets USING (doc_id)
