"""Brute-force DuckDB SQL that computes exact reference results for three corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def _shingles_sql(key: str, table: str, words: str, width: int) -> str:
    return f"""
    SELECT DISTINCT {key}, shingle FROM (
        SELECT {key}, place, count(*) OVER (PARTITION BY {key}) AS n_words,
               string_agg(word, ' ') OVER (
                   PARTITION BY {key} ORDER BY place
                   ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
               ) AS shingle
        FROM (
            SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT {key}, {words} AS words FROM (SELECT DISTINCT {key}, text FROM {table}))
        )
    )
    WHERE place <= greatest(n_words - {width - 1}, 1)
    """


_WHITESPACE_TOKENS = rf"regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE shingles AS ({_shingles_sql("doc_id", "documents", _WHITESPACE_TOKENS, 3)}),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id, n
"""

CONTAMINATED_DOCUMENTS = f"""
WITH in_documents AS ({_shingles_sql("doc_id", "documents", _ALPHANUMERIC_TOKENS, 5)}),
in_items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM ({_shingles_sql("item_id", "benchmark", _ALPHANUMERIC_TOKENS, 5)})
), pairs AS (
    SELECT doc_id, item_id, count(*) / n AS containment
    FROM in_documents JOIN in_items USING (shingle)
    GROUP BY doc_id, item_id, n
    HAVING 100 * count(*) >= 80 * n
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN pairs USING (doc_id)
GROUP BY doc_id
"""
