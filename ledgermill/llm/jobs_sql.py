"""DuckDB reference queries for the corpus jobs expressible in SQL, written for clarity rather than scale."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 90 * (x.n_shingles + y.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
), components AS (
    SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    doc_id = component_id AS is_first
FROM sizes JOIN components USING (doc_id)
"""

SHARD_ASSIGNMENTS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), placed AS (
    SELECT *, (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_offset, sum(size) OVER () AS total FROM sized
), cut AS (
    SELECT *, ((2 * byte_offset + size) * 8 // (2 * total))::INTEGER AS shard FROM placed
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, byte_offset FROM cut
"""

BEST_DOCUMENTS_PER_ITEM = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
    UNION ALL
    SELECT 'item', item_id, row_number() OVER (), text FROM (SELECT DISTINCT item_id, text FROM benchmark)
), uses AS (
    SELECT kind, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, row_no, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY row_no) AS length
    FROM uses WHERE kind = 'document' GROUP BY id, row_no, term
), totals AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf) AS total_length FROM postings
), scores AS (
    SELECT item.id AS item_id, item.row_no AS item_no, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * length * documents) // total_length)))
    )::BIGINT AS score
    FROM uses item JOIN postings USING (term), totals
    WHERE item.kind = 'item' GROUP BY item.id, item.row_no, doc_id, postings.row_no
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
