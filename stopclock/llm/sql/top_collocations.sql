-- Each language's 2,000 best phrases of two to four words, by the Dice coefficient of their weakest cut.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents,
         unnest(regexp_split_to_array(
             translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
         )) AS split(piece)
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[first:first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)])
               AS phrase
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 30
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), inner_phrases AS (
    SELECT lang, size, phrase, f AS a, first, last, array_to_string(string_split(phrase, ' ')[first:last], ' ') AS part
    FROM counts, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
    WHERE first <= last AND last <= size AND last - first + 1 < size
), counted_parts AS (
    SELECT inner_phrases.*, counts.f FROM inner_phrases
    JOIN counts ON counts.lang = inner_phrases.lang AND counts.phrase = inner_phrases.part
), weakest_cuts AS (
    SELECT lang, phrase, head.a, head.f AS l, tail.f AS r, (2000000 * head.a::HUGEINT // (l + r))::BIGINT AS score
    FROM counted_parts AS head JOIN counted_parts AS tail USING (lang, phrase, size)
    WHERE head.first = 1 AND tail.first = head.last + 1 AND tail.last = size
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, head.last) = 1
), absorbed AS (
    SELECT lang, part AS phrase FROM counted_parts WHERE 100 * a >= 80 * f
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest_cuts ANTI JOIN absorbed USING (lang, phrase) JOIN totals USING (lang)
QUALIFY rank <= 2000
