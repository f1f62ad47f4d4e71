"""Column builders. All but ``html`` are built-in expressions and never leave the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once per row.

    The optimizer may copy a named column into the lambda of an array function, where it would be
    computed again for every element. It cannot do that to a lambda's own argument.
    """
    return transform(array(value), lambda bound: body(bound))[0]
