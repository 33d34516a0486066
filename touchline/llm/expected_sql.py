"""DuckDB reference queries for the corpus reports that can be expressed in SQL. Tests use them for expected results."""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS gram
    FROM items WHERE width > 0
),
doc_words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
),
doc_windows AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS gram
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM doc_windows JOIN item_windows USING (gram)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
