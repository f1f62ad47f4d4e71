"""DuckDB SQL reference implementations of the corpus queries.

Columns that depend on a model or on additional rules are omitted, so each statement covers only
the leading columns of its query.
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_RULE_MATCHES = f"""
WITH rules(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), parsed AS (
    SELECT page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS rule
FROM parsed p
"""

BASE_QUALITY_MEASURES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), starts AS (
    SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS run
    FROM docs
), repeated AS (
    SELECT row_no, start FROM starts QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)
"""

_LOWER_TEXT = _LOWER.format("coalesce(text, '')")
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT DISTINCT item, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), runs AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_no, item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (run)
), totals AS (
    SELECT row_no, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN totals USING (row_no)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY 1
), shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(row_no, id) AS (
    SELECT row_no, doc_id FROM docs
    UNION
    SELECT other, id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs
JOIN (SELECT row_no, min(id) AS component_id FROM reached GROUP BY 1) USING (row_no)
LEFT JOIN sizes USING (row_no)
"""
