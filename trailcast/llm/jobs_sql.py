"""DuckDB reference queries for the corpus jobs, run against the ``documents`` view."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS = "SELECT doc_id, coalesce(text, '') AS text FROM documents"

REMOVE_BOILERPLATE_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM ({_TEXTS})),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER.format("line")}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key FROM lines
),
frequent AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent USING (key)
GROUP BY doc_id
"""

GROUP_EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM ({_TEXTS})
WINDOW copies AS (PARTITION BY text)
"""

LICENSE_NAMES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ({_TEXTS})
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
        unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM worded
),
names AS (
    SELECT doc_id, place,
        CASE WHEN one IN ('mit', 'apache') AND two = 'license' THEN one
             WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN names USING (doc_id)
GROUP BY doc_id
"""
