"""Results stated in plain DuckDB SQL over the corpus's tables, as a second opinion."""

from clubtally.llm.queries import URL_RULES

URL_VERDICTS = rf"""
WITH rules(host, path, verdict) AS ({URL_RULES}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC
    LIMIT 1
) AS best ON true
"""

WORDS_LEFT_WITHOUT_REPEATS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS wording, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE width = 20
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
