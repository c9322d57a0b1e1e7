WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), echoes AS (
    SELECT doc_id, count(*) AS n FROM windows WHERE run[1] = run[2] GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_dup_lines <= 30 * len(lines)
        AND 100 * coalesce(echoes.n, 0) <= 30 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 40 * word_chars
        AND 100 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= 50 * word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN echoes USING (doc_id)
