WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text
                               || ' ' || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS five_words
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
matches AS (
    SELECT doc_id, here.place, there.place - here.place AS shift
    FROM windows AS here JOIN windows AS there USING (doc_id, five_words) WHERE here.place <> there.place
),
covered AS (
    SELECT doc_id, count(*) AS covered_words, sum(length(word)) AS covered_chars
    FROM (SELECT DISTINCT doc_id, place + unnest(range(5)) AS place FROM (SELECT DISTINCT doc_id, place FROM matches))
    JOIN words USING (doc_id, place) GROUP BY doc_id
),
-- Consecutive windows that match at the same shift are one repeat.
longest AS (
    SELECT doc_id, max(windows) + 4 AS repeat_length
    FROM (SELECT doc_id, count(*) AS windows
          FROM (SELECT doc_id, shift, place - row_number() OVER (PARTITION BY doc_id, shift ORDER BY place) AS stretch
                FROM matches WHERE shift > 0)
          GROUP BY doc_id, shift, stretch)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words, coalesce(covered_chars, 0)::BIGINT AS repeat_chars,
           coalesce(repeat_length, 0) AS longest_repeat
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * repeat_chars <= 20 * word_chars AND longest_repeat <= 100 AS kept,
       repeat_chars, longest_repeat
FROM measured
