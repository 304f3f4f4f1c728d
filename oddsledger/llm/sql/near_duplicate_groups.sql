WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS member, doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT member, doc_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT member, doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY member ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT member, count(*) AS n_shingles FROM shingles GROUP BY member
), overlapping AS (
    SELECT own.member, other.member AS partner, count(*) AS shared
    FROM shingles own JOIN shingles other USING (shingle)
    WHERE own.member <> other.member AND own.doc_id IS NOT NULL AND other.doc_id IS NOT NULL
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT own.member, partner
    FROM overlapping JOIN sizes own USING (member) JOIN sizes other ON other.member = partner
    WHERE 100 * shared >= 80 * (own.n_shingles + other.n_shingles - shared)
), reached(member, reached_id) AS (
    SELECT member, doc_id FROM worded
    UNION
    SELECT partner, reached_id FROM reached JOIN links USING (member)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.member = worded.member) AS component_id,
    (SELECT count(*) FROM links WHERE links.member = worded.member) AS n_links
FROM worded LEFT JOIN sizes USING (member)
