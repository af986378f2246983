"""Reference DuckDB SQL queries used to validate the output of some of the jobs."""

QUALITY_REPORT = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT n, source, md5(text) AS content, line, regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT n, source, text, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, words) AS holders,
           holders > 10 OR (holders >= 4 AND holders > 0.1 * count(DISTINCT content) OVER (PARTITION BY source)) AS gone
    FROM lines
), by_line AS (
    SELECT n, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (gone) AS n_removed_lines,
           sum(len(words)) FILTER (gone) AS n_removed_words
    FROM judged_lines GROUP BY n
), windows AS (
    SELECT n, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS five
    FROM texts
), by_window AS (
    SELECT n, len(list_distinct(flatten(list(range(start, start + 5))))) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, five) > 1) GROUP BY n
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN by_line USING (n) LEFT JOIN by_window USING (n)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.2 * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM measured
"""

# The URL verdict columns determined by the allow/block rules. The verdict is null when no rule matches.
URL_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), counts AS (
    SELECT lang, source, term, count(n)::HUGEINT AS uses
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN (SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT n) >= 10) USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 2 * count(*) OVER (PARTITION BY lang, source) AS smoothing,
           1 + 1000000000 * (uses + 2) // (sum(uses) OVER (PARTITION BY lang, source) + smoothing) AS p,
           1 + 1000000000 * (sum(uses) OVER (PARTITION BY lang, term) + 2)
               // (sum(uses) OVER (PARTITION BY lang) + smoothing) AS q
    FROM counts
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS f
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""

CHAT_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), escapes AS (
    SELECT *, list_sum(list_transform(
        ['\', '<s>', '<|text|>', '</s>', '[INST]', '[/INST]', '<<SYS>>', '<</SYS>>', '<|endoftext|>'],
        lambda control: len(string_split(role || chr(10) || text, control)) - 1)) AS added
    FROM turns
), gathered AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained,
           sum(length('<s><|text|></s>' || role || text) + added) AS formatted_chars
    FROM escapes GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256, CAST(formatted_chars AS BIGINT) AS formatted_chars
FROM gathered
"""
