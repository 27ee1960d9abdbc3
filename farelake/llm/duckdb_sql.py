"""Brute-force DuckDB reference implementations of the search and deduplication queries."""

_WORD = r"'[^\x20\x09-\x0D]+'"


def _shingles_sql(table: str, key: str, widths: str) -> str:
    return rf"""
        SELECT DISTINCT {key}, unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS shingle
        FROM (SELECT *, unnest({widths}) AS width
              FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
                    FROM {table}))
        WHERE width > 0"""


BENCHMARK_LEAKS_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM ({_shingles_sql("benchmark", "item_id", "[least(len(words), 5)]")})),
widths AS (SELECT list(DISTINCT len(string_split(shingle, ' '))) AS used FROM items)
SELECT doc_id, item_id, count(*) / size AS containment
FROM ({_shingles_sql("documents", "doc_id", "(SELECT used FROM widths)")}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, size
HAVING 100 * count(*) >= 80 * size"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(
        text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS words
    FROM documents),
sets AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN sets USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM sets x JOIN sets y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS all_words FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
        AS is_repeat
    FROM windows),
judged AS (
    SELECT doc_id, word, place,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""
