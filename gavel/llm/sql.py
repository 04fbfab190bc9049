"""DuckDB reference queries for testing the reports that can be expressed in SQL."""

import string

from gavel.llm.queries import BLOCKED_HOST_WORDS, SITE_RULES


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


EXACT_DUPLICATES = f"""
WITH normalised AS (SELECT doc_id, {_ascii_lower("coalesce(text, '')")} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

URL_VERDICTS = f"""
WITH rules AS (
    SELECT action, rule, split_part(rule, '/', 1) AS host, regexp_extract(rule, '/.*') AS path
    FROM (VALUES {", ".join(map(str, SITE_RULES))}) listed(action, rule)
), addresses AS (
    SELECT page_id,
           {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT a.*, rule, action, (
        SELECT '*^' || word || '^*' FROM unnest({BLOCKED_HOST_WORDS}) words(word)
        WHERE r.rule IS NULL AND list_contains(regexp_extract_all(a.host, '[a-z0-9]+'), word)
        ORDER BY length(word) DESC, word DESC LIMIT 1
    ) AS keyword
    FROM addresses a LEFT JOIN rules r
      ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(action, if(keyword IS NULL, 'allow', 'block')) AS verdict, keyword
FROM judged
"""
