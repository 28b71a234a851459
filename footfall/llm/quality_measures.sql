-- The quality measures of each document, and whether they fail it whatever its host.
WITH texts AS (
    SELECT
        row_number() OVER () AS number,
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT number, place, word, lead(word, 1) OVER text AS second, lead(word, 2) OVER text AS third
    FROM placed
    WINDOW text AS (PARTITION BY number ORDER BY place)
), repeated AS (
    SELECT number, unnest([place, place + 1, place + 2]) AS covered
    FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY number, word, second, third) > 1
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT covered) FROM repeated WHERE number = texts.number) AS n_repeat_words,
    len(words) < 50 OR 100 * (
        SELECT count(DISTINCT covered) FROM repeated WHERE number = texts.number
    ) > 50 * len(words) AS base_failed
FROM texts
