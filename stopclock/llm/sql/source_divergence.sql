-- For each source of each language: its distance from every other source, and the 50 terms that it most overuses.
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
           ) AS terms
    FROM documents
), kept AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts)
    GROUP BY ALL HAVING count(*) >= 30
), used AS (
    SELECT lang, source, term, count(*) AS times
    FROM (SELECT lang, source, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), counts AS (
    SELECT lang, source, term, coalesce(times, 0)::HUGEINT AS times,
           count(*) OVER (PARTITION BY lang, source) AS n_terms
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, times,
           1 + 1000000000 * (times + 5) // (sum(times) OVER (PARTITION BY lang, source) + 5 * n_terms) AS p,
           1 + 1000000000 * (sum(times) OVER (PARTITION BY lang, term) + 5)
               // (sum(times) OVER (PARTITION BY lang) + 5 * n_terms) AS q
    FROM counts
    UNION ALL
    -- A term that adds nothing, so that sources are paired in a language without terms too.
    SELECT DISTINCT lang, source, '', 0, 0, 0 FROM texts
), parts AS (
    SELECT lang, own.source, 'pair' AS part, other.source AS item, sum(abs(own.p - other.p)) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    WHERE own.source <> other.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE times > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
