-- The measures of each text's shape, and whether it fails on them.
-- uses: document_words
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
LEFT JOIN (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM range(5) AS steps(step), (
        SELECT doc_id, start
        FROM (
            SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
                   unnest([words[start:start + 4] FOR start IN range(1, len(words) - 3)]) AS five_words
            FROM document_words
        )
        QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1
    )
    GROUP BY doc_id
) USING (doc_id)
