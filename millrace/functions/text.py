"""String expressions for trimming, null tokens, lists, keywords, CSV records and URLs."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from millrace.functions import ColumnOrName, as_column

# The code points that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in exported files, in lowercase.
NULL_TOKENS = ("", "null", "na", "none", "nan")

# Contents of a quoted CSV field. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def is_one_of(text: Column, tokens: Sequence[str]) -> Column:
    """Return true if the string equals one of ``tokens``, ignoring case.

    Uses a regex because the first ``lower`` call on an executor takes seconds to load case tables.
    """
    return text.rlike(rf"(?iu)^(?:{'|'.join(map(re.escape, tokens))})\z")


def tokens_to_null(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Convert ``tokens`` to null, ignoring case and padding. Other values are unchanged."""
    trimmed = trim(text)
    is_too_long = octet_length(trimmed) > max(len(token.encode()) for token in tokens)
    return when(is_too_long | ~is_one_of(trimmed, tokens), as_column(text))


def split_list(text: ColumnOrName, separator: str = ", ") -> Column:
    """Split on a literal separator, keeping order, duplicates and empty items. Null stays null."""
    return split(text, re.escape(separator), -1)


def last_character(text: ColumnOrName) -> Column:
    """Return the last code point, such as a price's currency symbol. Empty strings stay empty."""
    return substring(text, -1, 1)


def classify_by_keyword(
    text: ColumnOrName, labels: Mapping[str, str], fallback: ColumnOrName
) -> Column:
    """Return the label of the first keyword that matches, ignoring case, or else ``fallback``."""
    text = as_column(text)
    matches = [
        when(text.rlike(f"(?iu){re.escape(kw)}"), label) for kw, label in labels.items()
    ]
    return coalesce(*matches, as_column(fallback))


def normalized_name(header: ColumnOrName) -> Column:
    """Normalize a header such as ``Cost of sales:`` to ``cost_of_sales``.

    Use this for per-file headers stored as column values. ``cleaning.normalize_names`` applies the
    same rule to DataFrame column names.
    """
    underscored = regexp_replace(lower(strip(header)), r"[^\p{L}\p{Nd}]+", "_")
    return strip_suffix(underscored, "_")


def csv_fields(line: ColumnOrName) -> Column:
    """Split one CSV record into a variable-length array of fields.

    A field that starts with a double quote is quoted, with inner quotes escaped by doubling. Other
    quotes are literal. Unlike ``from_csv``, this preserves padding and stray quotes exactly.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'), 1
    )
    quoted_regex = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'

    def unquote(field: Column) -> Column:
        content = replace(regexp_extract(field, quoted_regex, 1), lit('""'), lit('"'))
        suffix = regexp_extract(field, quoted_regex, 2)
        return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

    has_quotes = as_column(line).contains('"')
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(split(line, ","))


def request_parts(request: ColumnOrName) -> tuple[Column, Column]:
    """Extract an HTTP request line's method and target; both null with fewer than two tokens."""
    method, target = (
        regexp_extract(request, r"^\s*+(\S++)\s++(\S++)", n) for n in (1, 2)
    )
    return empty_to_null(method), empty_to_null(target)


def strip_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove one trailing ``suffix`` if it matches exactly."""
    text = as_column(text)
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def url_key(url: ColumnOrName, marker: str | None = None) -> Column:
    """Extract the part of a URL after the last ``marker``, trimming surrounding slashes.

    Returns null if the marker is not found, or the last path segment if no marker is given.
    """
    url, slash = as_column(url), lit("/")
    if marker is None:
        return substring_index(btrim(url, slash), "/", -1)
    return when(url.contains(marker), btrim(substring_index(url, marker, -1), slash))
