WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS text,
           md5(text) AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc, source, content, line, len(words) AS n_words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
        FROM (SELECT doc, source, content, unnest(string_split(text, chr(10))) AS line FROM docs)
    )
    WHERE len(words) > 0
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS holders,
           count(DISTINCT content) OVER (PARTITION BY source) AS host_documents,
           holders >= 5 AND (holders > 20 OR holders > 0.05 * host_documents) AS removed
    FROM lines
), by_line AS (
    SELECT doc, count(*) - count(DISTINCT line) AS repeated, count(*) FILTER (removed) AS lost_lines,
           sum(n_words) FILTER (removed) AS lost_words
    FROM counted
    GROUP BY doc
), windows AS (
    SELECT doc, first, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs)
    WINDOW ahead AS (PARTITION BY doc ORDER BY first ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), by_window AS (
    SELECT doc, count(DISTINCT first + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1), range(8) AS steps(step)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost_words >= greatest(20, n_words / 4), true) AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::bigint AS n_removed_words
FROM docs
LEFT JOIN by_line USING (doc)
LEFT JOIN by_window USING (doc)
