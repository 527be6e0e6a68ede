"""DuckDB SQL for the corpus queries that can be expressed in SQL."""

from cutline.llm.quality_rules import STOP_WORDS

_STOP_SPELLINGS = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS wording
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(wording) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF word IN {_STOP_SPELLINGS}]) AS n_stop
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'words' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeat_word_share' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols_per_word' END,
        CASE WHEN 10 * n_capitals > 3 * word_chars THEN 'capital_share' END,
        CASE WHEN n_words >= 60 AND 25 * n_stop < n_words THEN 'stop_word_share' END,
        CASE WHEN 10 * n_dup_lines > 6 * n_lines THEN 'dup_line_share' END,
        CASE WHEN n_words < 2 * n_lines THEN 'words_per_line' END) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       broken_rules = '' AS kept, broken_rules
FROM judged
"""

_NORMAL_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_NORMAL_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMAL_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, words[start:start + 12] AS wording
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM items)
    WHERE len(words) > 0
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), passages AS (
    SELECT doc_id, place, words[1:length] AS wording
    FROM ahead JOIN (SELECT DISTINCT len(wording) AS length FROM windows) ON length <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(wording))) AS place
          FROM passages JOIN windows USING (wording))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(list_count(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
