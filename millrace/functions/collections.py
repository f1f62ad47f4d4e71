"""Column expressions for maps and arrays."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lit, try_element_at, when

from millrace.functions import ColumnOrName


def map_get(map_col: ColumnOrName, key: str, default: int = 0) -> Column:
    """Look up ``key``, returning ``default`` for a null map, a missing key or a null value."""
    return coalesce(try_element_at(map_col, lit(key)), lit(default))


def map_sum(map_col: ColumnOrName, keys: Sequence[str]) -> Column:
    """Sum the values for ``keys`` as a bigint. Other keys are ignored."""
    return sum((map_get(map_col, key) for key in keys), lit(0).cast("bigint"))


def array_where(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of the values whose condition is true, from ``(condition, value)`` pairs.

    ``array_compact`` would do the same, but disables codegen for all of its inputs.
    """
    return concat(
        *[when(cond, array(value)).otherwise(array()) for cond, value in pairs]
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Build an array of the names of all true conditions. Null conditions count as false."""
    return array_where((cond, lit(name)) for name, cond in conditions.items())
