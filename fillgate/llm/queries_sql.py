"""Straightforward DuckDB SQL reference implementations of `fillgate.llm.queries`."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_DOCUMENT_WORDS = f"(SELECT doc_id, {_WORDS.format('text')} AS words FROM documents)"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLACED_WORDS = f"""(
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM {_DOCUMENT_WORDS})"""


def _windows(width: int) -> str:
    return f"""(
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS run
    FROM {_PLACED_WORDS} QUALIFY place + {width - 1} <= n)"""


NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, {_LOWER.format("run")} AS shingle FROM (
        SELECT doc_id, run FROM {_windows(4)} UNION ALL
        SELECT doc_id, array_to_string(words, ' ') FROM {_DOCUMENT_WORDS}
        WHERE len(words) BETWEEN 1 AND 3)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT here, there
    FROM (SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON here = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

DOCUMENT_QUALITY = rf"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, source, md5(text) AS digest, line, len(words) AS words,
        lower(regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g')) AS plain
    FROM (SELECT *, {_WORDS.format("line")} AS words
          FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM documents))
    WHERE len(words) > 0),
hosts AS (
    SELECT source, count(DISTINCT [md5(text)]) AS size FROM documents GROUP BY source),
per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats,
        count(*) FILTER (holders > greatest(5, 0.01 * size)) AS lost_lines,
        sum(words) FILTER (holders > greatest(5, 0.01 * size)) AS lost_words
    FROM (SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, plain) AS holders
          FROM lines) l
    JOIN hosts h ON h.source IS NOT DISTINCT FROM l.source GROUP BY doc_id),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS covered FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM {_windows(8)} QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    coalesce(repeats, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND coalesce(n_words - lost_words >= 20 AND 2 * lost_words <= n_words, true)
        AS kept,
    coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM documents JOIN {_DOCUMENT_WORDS} USING (doc_id)
LEFT JOIN per_document USING (doc_id) LEFT JOIN repeated USING (doc_id)"""

DEDUPLICATED_PASSAGES = f"""
WITH removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS gone
    FROM (FROM {_windows(50)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
per_document AS (
    SELECT doc_id, count(*) AS total, count(gone) AS lost,
        string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL) AS remaining
    FROM {_PLACED_WORDS} LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, coalesce(total, 0) AS n_words, coalesce(lost, 0) AS n_removed,
    sha256(coalesce(remaining, '')) AS kept_sha256
FROM documents LEFT JOIN per_document USING (doc_id)"""

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(decision, domain, start) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
SELECT page_id, host, path, domain || start AS rule, coalesce(decision, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
