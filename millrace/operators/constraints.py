"""Table constraints, validated with queries because Parquet does not enforce them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, length, lit

from millrace.functions.collections import names_where
from millrace.operators.joins import filter_by_keys


class ConstraintError(ValueError):
    """Raised to abort a load when rows violate the table's constraints."""


@dataclass(frozen=True)
class Constraints:
    """Row-level constraints for a table. As in SQL, nulls pass the length and range checks.

    Ranges are inclusive ``(min, max)`` bounds, where None means unbounded.
    """

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int | None, int | None]] = field(default_factory=dict)

    def breaches(self) -> dict[str, Column]:
        """Map each rule name to a predicate that is true for rows that violate it."""
        rules = {f"{name}_null": isnull(name) for name in self.not_null}
        for name, limit in self.max_length.items():
            rules[f"{name}_length"] = length(name) > limit
        for name, (low, high) in self.ranges.items():
            rules[f"{name}_range"] = (col(name) < lit(low)) | (col(name) > lit(high))
        return rules


def find_failed_checks(
    df: DataFrame, row_id: str, checks: Mapping[str, Column], check_col: str
) -> DataFrame:
    """Return one row per input row and failed check, using a single scan."""
    return df.select(row_id, explode(names_where(checks)).alias(check_col))


def check_constraints(
    df: DataFrame, row_id: str, constraints: Constraints, unique: str | None = None
) -> DataFrame:
    """List every ``rule`` each row violates. All rows sharing a ``unique`` value are reported."""
    violations_df = find_failed_checks(df, row_id, constraints.breaches(), "rule")
    if unique is None:
        return violations_df
    keys_df = df.select(row_id, unique).filter(col(unique).isNotNull())
    duplicate_keys_df = keys_df.groupBy(unique).count().filter(col("count") > 1)
    duplicates_df = filter_by_keys(keys_df, duplicate_keys_df, [unique])
    return violations_df.unionByName(
        duplicates_df.select(row_id, lit(f"{unique}_unique").alias("rule"))
    )
