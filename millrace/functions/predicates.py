"""Data quality predicates for ``DataFrame.where`` or ``constraints.find_failed_checks``."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnull, lit

from millrace.functions import ColumnOrName, as_column
from millrace.functions.parsing import parse_as


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def any_negative(columns: Sequence[str]) -> Column:
    """Return true if any of the string columns holds a plain negative decimal.

    Formatted values such as ``-1 290 \u20bd`` are not numeric, and ``-0.0`` is not negative.
    """
    negative_regex = r"^ *+-(?=[0.]*+[1-9])[0-9]++(?:\.[0-9]++)? *+\z"
    return any_of(col(name).rlike(negative_regex) for name in columns)


def out_of_domain(value: ColumnOrName, allowed: Sequence[object]) -> Column:
    """Return true if the value is null or not in ``allowed``."""
    value = as_column(value)
    return value.isNull() | ~value.isin(*allowed)


def uncastable(text: ColumnOrName, data_type: str) -> Column:
    """Return true if the string is null or cannot be parsed as ``data_type``."""
    return parse_as(text, data_type).isNull()


def is_finite(value: ColumnOrName) -> Column:
    """Return true if the value is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def is_above(value: ColumnOrName, threshold: float) -> Column:
    """Return true if the value exceeds ``threshold``. Excludes NaN, which Spark sorts highest."""
    return (as_column(value) > threshold) & ~isnan(value)
