"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def reasons(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks that evaluate to true, in order, or null if none do."""
    matched_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    return F.when(any_of(checks.values()), matched_names)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
