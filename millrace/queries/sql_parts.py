"""DuckDB SQL expression builders shared by the ``*_sql`` modules."""

from millrace.functions.text import WHITE_SPACE

DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def try_cast_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that casts a string to an integer, or NULL if it is invalid."""
    matches_format = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {matches_format} THEN TRY_CAST({expr} AS {sql_type}) END)"


def try_cast_decimal(expr: str, sql_type: str) -> str:
    """Build SQL that casts a plain decimal string to ``sql_type``, or NULL if it is invalid."""
    matches_format = f"regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *')"
    return f"(CASE WHEN {matches_format} THEN TRY_CAST({expr} AS {sql_type}) END)"


def try_cast_date(expr: str) -> str:
    """Build SQL that casts a ``yyyy-MM-dd`` string to a date, or NULL if it is invalid."""
    matches_format = rf"regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d *') AND {expr} NOT LIKE '%0000-%'"
    return f"(CASE WHEN {matches_format} THEN TRY_CAST({expr} AS DATE) END)"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    whitespace = "".join(f"\\x{{{ord(character):x}}}" for character in WHITE_SPACE)
    return f"regexp_replace({expr}, '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"


def rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides and rounds half away from zero, using integers scaled by 10^9."""
    dividend, divisor = (
        f"CAST(CAST({operand} AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DECIMAL(30,0)) * {10**-scale})"


def percentage(part: str, total: str) -> str:
    """Build SQL for a percentage rounded half up to 2 decimal places."""
    return f"CAST({rounded_quotient(f'100 * {part}', total, 2)} AS DOUBLE)"


def exact_mean(expr: str, scale: int) -> str:
    """Build a mean aggregate that uses decimal arithmetic and rounds half away from zero."""
    return rounded_quotient(
        f"sum(TRY_CAST({expr} AS DECIMAL(28,9)))", f"count({expr})", scale
    )


def mean_of_doubles(expr: str, scale: int) -> str:
    """Build ``exact_mean`` as a double, falling back to ``avg`` if any magnitude reaches 1e18."""
    exact = f"CAST({exact_mean(expr, scale)} AS DOUBLE)"
    fallback = f"round(avg({expr}), {scale})"
    return f"if(max(abs({expr})) < 1e18, {exact}, {fallback})"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL for integer division with half-even rounding."""
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({numerator} // {divisor})"
    twice_remainder = f"2 * ({numerator} % {divisor})"
    rounding_cases = f"CASE WHEN {twice_remainder} > {divisor} THEN 1 WHEN {twice_remainder} < {divisor} THEN 0"
    return f"({quotient} + {rounding_cases} ELSE {quotient} % 2 END)"


def json_objects(feed: str) -> str:
    """The documents of a feed whose body is one JSON object."""
    return f"""(
    SELECT * FROM (
        SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS body
        FROM json_docs WHERE feed = '{feed}'
    ) WHERE json_type(body) = 'OBJECT'
)"""


def json_extract_as(sql_type: str, path: str, body: str = "body") -> str:
    """Build SQL that extracts a JSON value as ``sql_type``, or NULL on a type mismatch."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }.get(sql_type, "'BIGINT', 'UBIGINT'")
    value = f"TRY_CAST(json_extract_string({body}, '{path}') AS {sql_type})"
    return f"(CASE WHEN json_type({body}, '{path}') IN ({json_types}) THEN {value} END)"
