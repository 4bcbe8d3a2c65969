-- The base quality signals of every document, in DuckDB's dialect.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM split
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) AS copies FROM starts
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE copies > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(covered.n_words, 0) > 20 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
