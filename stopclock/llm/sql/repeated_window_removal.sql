-- What each document keeps when runs of 13 words that a document with a smaller id has are removed.
-- uses: document_words
SELECT doc_id, len(words) AS n_words, coalesce(removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM document_words
LEFT JOIN (
    SELECT doc_id, count(*) FILTER (covered) AS removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT covered) AS kept
    FROM (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS covered
        FROM (
            SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
            FROM (
                SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS run
                FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
            )
        )
    )
    GROUP BY doc_id
) USING (doc_id)
