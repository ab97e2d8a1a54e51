"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from catchment.llm.quality_rules import ALL_STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGE_REMOVAL = f"""
    WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
    places AS (SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM places),
    repeats AS (SELECT *, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeated FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) IS TRUE AS removed
        FROM repeats)
    SELECT docs.doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM docs LEFT JOIN covered USING (doc) GROUP BY doc, docs.doc_id"""

QUALITY_RULE_REPORT = rf"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    places AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
        FROM places),
    repeats AS (SELECT *, len(ahead) = 8 AND count(*) OVER (PARTITION BY doc, ahead) > 1 AS repeated FROM windows),
    covered AS (
        SELECT doc FROM repeats QUALIFY bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 7 PRECEDING)),
    counts AS (
        SELECT *, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines,
            (SELECT count(*) FROM covered WHERE covered.doc = docs.doc) AS n_repeat_words
        FROM docs),
    judged AS (
        SELECT *, list_filter([
            if(n_words < 20, 'length', NULL),
            if(10 * n_repeat_words > 3 * n_words, 'repeated_words', NULL),
            if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(50 * len([word FOR word IN words IF lower(word) IN {sorted(ALL_STOP_WORDS)}]) < greatest(n_words, 1),
                'stop_words', NULL),
            if(5 * len(regexp_extract_all(whole, '\p{{Lu}}')) > 2 * word_chars, 'capitals', NULL),
            if(5 * n_dup_lines > 2 * len(lines), 'duplicate_lines', NULL),
            if(10 * len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦▪]\s')]) > 9 * len(lines),
                'bullet_lines', NULL),
            if(10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) > 3 * len(lines),
                'ellipsis_lines', NULL)
        ], lambda rule: rule IS NOT NULL) AS failed_rules
        FROM counts)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = [] AS kept, failed_rules
    FROM judged"""
