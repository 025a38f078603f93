WITH parsed AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len([x FOR x IN words IF NOT regexp_matches(x, '\pL')]) <= 20 * n_words
           AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 50 * word_chars
           AND 100 * n_dup_lines <= 30 * len(lines)
           AND 100 * len([x FOR x IN lines IF regexp_matches(x, '^[ \t]*[-*•‣◦]')]) <= 90 * len(lines)
           AND 100 * len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[ \t\r]*$')]) <= 30 * len(lines)
           AS kept
FROM parsed LEFT JOIN repeats USING (doc_id)
