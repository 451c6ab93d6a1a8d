"""Brute-force DuckDB SQL reference implementations of some of the entry points in `queries`, over the same tables."""

# Reference query for `benchmark_overlap`. Compares n-grams as strings, for every n-gram size in the benchmark items.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT true, NULL, item_id::VARCHAR, text FROM benchmark)),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts),
phrases AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM starts WHERE is_item AND start <= greatest(len(words) - 9, 1)),
windows AS (
    SELECT place, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM starts JOIN (SELECT DISTINCT split_part(phrase, ' ', 1) AS word, width FROM phrases) ON words[start] = word
    WHERE NOT is_item),
hits AS (
    SELECT place, item_id, unnest(range(start, start + width)) AS word FROM windows JOIN phrases USING (phrase, width)),
found AS (
    SELECT place, list(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY place)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated,
    coalesce(len([word FOR word IN hit IF NOT list_contains(hit, word - 1)]), 0) AS n_spans
FROM texts LEFT JOIN found USING (place) WHERE NOT is_item
"""

# Reference query for `repeated_passages`.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT place, unnest(range(1, len(words) - 33)) AS start,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM texts),
removed AS (
    SELECT DISTINCT place, unnest(range(start, start + 35)) AS position
    FROM windows WHERE passage IN (SELECT passage FROM windows GROUP BY passage HAVING count(*) > 1)),
kept AS (
    SELECT place, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
    ANTI JOIN removed USING (place, position) GROUP BY place)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (place)
"""

# Reference query for `url_verdicts`. Rules are listed longest first.
URL_VERDICTS_SQL = r"""
WITH split AS (
    SELECT page_id,
        translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, parts.path AS path
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)),
judged AS (
    SELECT *, [
        entry FOR entry IN [
            ['www.example.com', '/en/', 'allow'], ['example.com', '/en/', 'block'],
            ['net', '/es/', 'block'], ['net', '/fr/', 'block'], ['com', '/', 'allow']]
        IF ends_with('.' || host, '.' || entry[1]) AND starts_with(path, entry[2])] AS fitting
    FROM split)
SELECT page_id, host, path, fitting[1][1] || fitting[1][2] AS rule, coalesce(fitting[1][3], 'allow') AS verdict
FROM judged
"""
