"""DuckDB equivalents of the text queries that can be fully expressed in SQL."""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages),
resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN latest END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM resolved
"""

_NEAREST_ENTRIES = """
    SELECT vec_id, part, min((error, entry))[2] AS entry, min(error) AS error
    FROM (
        SELECT vec_id, part, entry, sum((x - c) * (x - c)) AS error
        FROM components JOIN {codebooks} USING (part, place) GROUP BY ALL)
    GROUP BY ALL"""

_MOVED_ENTRIES = (
    """
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, c) AS c
    FROM {codebooks} LEFT JOIN (
        SELECT part, entry, place, sum(x) AS total, count(*) AS n
        FROM components JOIN ("""
    + _NEAREST_ENTRIES
    + """) USING (vec_id, part) GROUP BY ALL)
    USING (part, entry, place)"""
)

VECTOR_CODES = f"""
WITH kept AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS number
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS MATERIALIZED (
    SELECT vec_id, number, place // size AS part, place, x
    FROM (
        SELECT vec_id, number, len(embedding) // 16 AS size,
            generate_subscripts(embedding, 1) - 1 AS place,
            floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
        FROM kept)),
seeded AS MATERIALIZED (
    SELECT part, number AS entry, place, x AS c FROM components WHERE number < 64),
moved AS MATERIALIZED ({_MOVED_ENTRIES.format(codebooks="seeded")}),
settled AS MATERIALIZED ({_MOVED_ENTRIES.format(codebooks="moved")}),
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(error)::BIGINT AS error
    FROM ({_NEAREST_ENTRIES.format(codebooks="settled")}) GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(c::VARCHAR, ',' ORDER BY part, entry, place)) FROM settled)
        AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
"""

SOURCE_DIVERGENCE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents),
tokens AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
vocabulary AS (
    SELECT lang, term, count(*) AS total FROM tokens GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
counts AS (
    SELECT lang, source, term, total, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM tokens GROUP BY ALL)
        USING (lang, source, term)),
shares AS MATERIALIZED (
    SELECT lang, source, term, n,
        1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000::HUGEINT * (total + 2) // sum(total + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
