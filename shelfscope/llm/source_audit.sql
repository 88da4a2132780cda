-- Word use of each language's sources, compared term by term (DuckDB).
-- Whole numbers only: hugeint keeps products exact.
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text,
           row_number() OVER () AS doc
    FROM documents
), words AS (
    SELECT lang, source, doc,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), vocabulary AS (
    SELECT t.lang, count(k.term) AS v, coalesce(sum(k.n), 0) AS n
    FROM (SELECT DISTINCT lang FROM texts) t LEFT JOIN kept k USING (lang) GROUP BY t.lang
), counted AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
    SELECT g.lang, g.source, coalesce(sum(c.n), 0) AS n
    FROM (SELECT DISTINCT lang, source FROM texts) g LEFT JOIN counted c USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT t.lang, t.source, k.term, coalesce(c.n, 0) AS n,
           (1 + 1000000000::hugeint * (coalesce(c.n, 0) + 2) // (t.n::hugeint + 2 * v.v))::hugeint AS p,
           (1 + 1000000000::hugeint * (k.n + 2) // (v.n::hugeint + 2 * v.v))::hugeint AS q
    FROM totals t JOIN vocabulary v USING (lang) JOIN kept k USING (lang)
    LEFT JOIN counted c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
    FROM totals a JOIN totals b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
               FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) s
           ON s.lang = a.lang AND s.source = a.source AND s.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::bigint AS value, rank::int AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
