"""DuckDB equivalents of the corpus jobs that can be expressed in SQL, run over views named after the input tables."""

_WORDS_SQL = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"

FILTER_INTERACTIONS = f"""
WITH RECURSIVE
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
texts AS (
    SELECT *, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents)),
judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 100 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text) THEN 'C' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
met AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (arrives AND NOT fails) AS kept,
       count(*) FILTER (arrives AND fails) AS removed,
       count(*) FILTER (fails AND NOT arrives) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (arrives AND fails AND good) AS good_lost,
       count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost,
       (sum(count(*) FILTER (arrives AND fails)) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM met GROUP BY part, filter_order, step, letter"""

BASE_QUALITY_RULES = f"""
WITH texts AS (
    SELECT *, {_WORDS_SQL} AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\\x20\\x09-\\x0D]')) AS lines
    FROM (SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS text FROM documents)),
placed AS (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT serial, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM placed WINDOW onwards AS (PARTITION BY serial ORDER BY place)),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY serial, three) > 1),
covered AS (SELECT serial, count(DISTINCT place + shift) AS covered FROM repeated, range(3) shifts(shift) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (serial)"""

LANGUAGE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT row_number() OVER () AS serial, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
placed AS (SELECT serial, lang, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM pieces),
suffixes AS (
    SELECT lang, one, one || ' ' || lead(one) OVER onwards AS two, two || ' ' || lead(one, 2) OVER onwards AS three
    FROM placed WINDOW onwards AS (PARTITION BY serial ORDER BY place)),
counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([one, two, three]) AS phrase FROM suffixes) WHERE phrase IS NOT NULL GROUP BY ALL),
candidates AS (SELECT lang, phrase, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
weakest AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r, (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts h ON h.lang = c.lang AND h.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts t ON t.lang = c.lang AND t.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
inside AS (
    SELECT lang, a AS longer, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase
    FROM candidates WHERE len(words) = 3)
SELECT w.lang, row_number() OVER (PARTITION BY w.lang ORDER BY score DESC, a DESC, w.phrase) AS rank,
       w.phrase, a, l, r, n, score
FROM weakest w JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
ANTI JOIN inside i ON i.lang = w.lang AND i.phrase = w.phrase AND 100 * longer >= 50 * a
QUALIFY rank <= 2000"""
