"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

from tillwatch.llm.queries import BLOCKED_HOSTS, URL_RULES

_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
blocked(host) AS (SELECT unnest({list(BLOCKED_HOSTS)})),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT a.*, r.host || r.path AS rule,
       coalesce(r.verdict, if(b.host IS NULL, 'allow', 'block')) AS verdict, b.host AS fallback_rule
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
LEFT JOIN blocked b ON ends_with('.' || a.host, '.' || b.host)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BASE_LICENSE_PHRASES = rf"""
WITH worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
labelled AS (
    SELECT doc_id,
           list_transform(list_zip(words, words[2:], words[3:]), lambda w: CASE
               WHEN w[1] = 'cc' AND w[2] = 'by' THEN 'cc-by'
               WHEN w[1] = 'general' AND w[2] = 'public' AND w[3] = 'license' THEN 'gpl'
               WHEN w[1] = 'all' AND w[2] = 'rights' AND w[3] = 'reserved' THEN 'reserved'
           END) AS labels,
           list_transform(labels, lambda label, i: if(label IS NULL, NULL, i - 1)) AS places
    FROM worded
)
SELECT doc_id, len(labels) AS n_words, list_count(labels) AS n_base,
       list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM labelled
"""

_TERMS = rf"unnest(regexp_extract_all(translate(text, {_TO_LOWER}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

RANKED_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
