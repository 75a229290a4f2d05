"""DuckDB reference SQL for the corpus query columns that can be computed exactly."""

_TEXTS_CTE = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents)"""
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

QUALITY_COUNTS = f"""
WITH {_TEXTS_CTE},
parts AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM texts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM parts),
windows AS (
    SELECT doc_id, pos, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS gram
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY pos)),
recurring AS (SELECT * FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
repeats AS (SELECT doc_id, count(DISTINCT pos + step) AS n FROM recurring, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

LICENSE_FAMILY_POSITIONS = rf"""
WITH {_TEXTS_CTE},
parts AS (SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM parts),
places AS (
    SELECT doc_id, pos,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license'
                THEN 'gpl' END AS family
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY pos) QUALIFY family IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(pos) AS n_base, min(pos) AS first_word, max(pos) AS last_word,
       coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM parts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_TEXTS_CTE},
parts AS (SELECT doc_id, regexp_extract_all(lowered, {_WORD_PATTERN}) AS words FROM texts),
sets AS (
    SELECT doc_id,
           list_distinct([words[i + 1:i + 5]::VARCHAR FOR i IN range(greatest(len(words) - 4, 1))]) AS grams
    FROM parts),
grams AS (SELECT doc_id, len(grams) AS size, unnest(grams) AS gram FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM grams a JOIN grams b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (FROM links UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
