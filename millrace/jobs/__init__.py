"""Batch jobs that run plans against stored tables and are safe to rerun after a failure."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from millrace.sources.tables import Table


class IncompleteSummary(RuntimeError):
    """Raised when a report needs an optional summary table that is missing loads."""


def require_all_loads(summary: Table, source: Table) -> None:
    """Raise ``IncompleteSummary`` if ``summary`` is missing loads from its source table."""
    if (num_missing := source.named_loads() - summary.named_loads()) > 0:
        raise IncompleteSummary(
            f"{summary.path} lacks {num_missing} of the loads of {source.path}"
        )


@dataclass(frozen=True)
class Outcome:
    """The result of a job run.

    ``rows`` is the main output as stored, ``facts`` holds counts and output paths, and
    ``reports`` holds additional DataFrames such as quarantined rows.
    """

    rows: DataFrame
    facts: Mapping[str, object] = field(default_factory=dict)
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
