"""DuckDB SQL equivalents of the word list queries."""

from millrace.queries.sql_parts import divide_half_even, strip_whitespace


def _words_sql(feed: str, word_expr: str) -> str:
    return f"""(
    SELECT line_id, {word_expr} AS word, CAST(length(word) AS INTEGER) AS word_length
    FROM text_lines WHERE feed = '{feed}' AND word <> ''
)"""


_PASSWORDS = _words_sql("passwords", strip_whitespace("line"))
_DICTIONARY = _words_sql("dictionary", f"lower({strip_whitespace('line')})")

PASSWORD_PROFILE = rf"""
SELECT count(*) AS entries,
    CAST({divide_half_even("sum(word_length)", "count(*)")} AS INTEGER) AS mean_length,
    stddev_pop(word_length) AS stddev_length,
    min(word_length) AS min_length, max(word_length) AS max_length,
    count(*) FILTER (regexp_full_match(word, '\p{{Nd}}+')) AS digits_only,
    count(*) FILTER (regexp_full_match(word, '\p{{L}}+')) AS letters_only
FROM {_PASSWORDS}
"""

PASSWORD_TOP_PATTERNS = f"""
SELECT ranking,
    CAST(row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, tie, pattern) AS INTEGER)
        AS place,
    pattern, count(*) AS entries
FROM (
    SELECT unnest(['length', 'prefix', 'suffix']) AS ranking, unnest([word_length, 0, 0]) AS tie,
        unnest([CAST(word_length AS VARCHAR), left(word, 3), right(word, 3)]) AS pattern
    FROM {_PASSWORDS}
)
GROUP BY ranking, tie, pattern QUALIFY place <= 5
"""

DICTIONARY_LENGTH_PROFILE = f"""
SELECT word_length, count(*) AS words, count(*) FILTER (contains(word, 'ё')) AS words_with_letter,
    row_number() OVER (ORDER BY count(*) DESC, word_length) = 1 AS is_commonest
FROM {_DICTIONARY} GROUP BY word_length
"""

DICTIONARY_EXTREME_WORDS = f"""
SELECT ranking,
    CAST(row_number() OVER (PARTITION BY ranking ORDER BY direction * word_length, word) AS INTEGER)
        AS place,
    word, word_length
FROM (
    SELECT *, unnest(['longest', 'shortest']) AS ranking, unnest([-1, 1]) AS direction
    FROM {_DICTIONARY}
)
QUALIFY place <= 5
"""

DICTIONARY_PALINDROMES = f"""
SELECT line_id, word
FROM (SELECT *, regexp_extract_all(word, '(?s).') AS letters FROM {_DICTIONARY})
WHERE letters = list_reverse(letters)
"""
