"""DuckDB statements of results that corpus jobs compute, for comparison on small tables."""

SOURCE_DIFFERENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), used AS (
    SELECT d, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x{00}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM used GROUP BY lang, term HAVING count(DISTINCT d) >= 10
), counts AS (
    SELECT g.lang, g.source, k.term, count(u.d) AS n, any_value(k.n) AS lang_n
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN used u ON (u.lang, u.source, u.term) = (g.lang, g.source, k.term)
    GROUP BY ALL
), rates AS (
    SELECT lang, source, term, n,
        1 + (1000000000 * (n + 2)) // (sum(n) OVER g + 2 * count(*) OVER g)::BIGINT AS p,
        1 + (1000000000 * (lang_n + 2)) // (sum(lang_n) OVER g + 2 * count(*) OVER g)::BIGINT AS q
    FROM counts WINDOW g AS (PARTITION BY lang, source)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0)::BIGINT AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN rates x ON (x.lang, x.source) = (a.lang, a.source) LEFT JOIN rates y ON (y.lang, y.source, y.term) = (b.lang, b.source, x.term)
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM rates WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM found
QUALIFY part = 'pair' OR rank <= 10
"""

DOCUMENTS_FOR_ITEMS = r"""
WITH docs AS (SELECT row_number() OVER () AS d, doc_id, text FROM documents),
used AS (
    SELECT d, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')) AS term FROM docs
), asked AS (
    SELECT item_id, text, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)
), size AS (SELECT d, count(*) AS n FROM used GROUP BY d),
whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM size),
uses AS (SELECT d, term, count(*) AS f FROM used GROUP BY d, term),
weight AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM uses, whole GROUP BY term),
scored AS (
    SELECT item_id, asked.text, d, sum(w * ((1000000000 * f) // (1000 * f + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN uses USING (term) JOIN weight USING (term) JOIN size USING (d), whole GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id, scored.text ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank, doc_id, score
FROM scored JOIN docs USING (d) WHERE score > 0 QUALIFY rank <= 20
"""
