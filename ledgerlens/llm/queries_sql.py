"""DuckDB reference SQL for some of the corpus queries, over the ``documents`` and ``labels`` views."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN md5(string_agg(word, ' ') OVER fifty) END AS passage
    FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen_before FROM windows
), covered AS (
    SELECT *, bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT + 2 AS weight FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 10
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, weight, count(document)::HUGEINT AS n
    FROM groups JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p, 1 + 1000000000 * weight // sum(weight) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT ours.lang, ours.source, 'pair' AS part, theirs.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM groups ours
    JOIN groups theirs ON ours.lang = theirs.lang AND ours.source != theirs.source
    LEFT JOIN shares a ON a.lang = ours.lang AND a.source = ours.source
    LEFT JOIN shares b ON b.lang = theirs.lang AND b.source = theirs.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, [
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content) THEN 'C' END,
        CASE WHEN regexp_matches(content, '[#$%&*|]') THEN 'D' END,
        CASE WHEN min(doc_id) OVER (PARTITION BY content) < doc_id THEN 'E' END
    ] AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), outcomes AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone FROM judged, steps
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (fails AND list_count(failed) = 1) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       sum(count(*) FILTER (fails AND NOT gone)) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM outcomes
GROUP BY part, filter_order, step, letter
"""
